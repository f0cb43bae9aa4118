"""Counts that tell clean prose from junk, for whole texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from moodlens.llm.words import SPACED, Words, shingle_hashes

SYMBOLS = b"#*$%&|<>"
STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

_IS_SYMBOL = bytes(b in SYMBOLS for b in range(256))
_IS_BREAK = bytes(b == 0x0A for b in range(256))
#: 1 for the first byte of every character that is part of a word.
_WORD_CHAR = bytes(SPACED[b] if b & 0xC0 != 0x80 else 0 for b in range(256))


def text_stats(column: pa.Array) -> list[np.ndarray]:
    """The STATS of each text, in that order; all 0 for a null or empty text.

    word_chars: characters inside words. n_symbols: characters of SYMBOLS.
    n_dup_lines: lines with a word that equal an earlier line. n_repeat_words:
    words inside runs of three words that occur twice or more in the text.
    """
    words = Words(column, SPACED, lower=False)
    return [words.per_row, _count(words, _WORD_CHAR), _count(words, _IS_SYMBOL), _repeated_lines(words),
            _repeated_words(words)]


def _count(words: Words, table: bytes) -> np.ndarray:
    """How many bytes of each row have a 1 in `table`."""
    at = np.flatnonzero(np.frombuffer(words.data.translate(table), np.int8))
    return np.diff(np.searchsorted(at, words.row_starts))


def _repeated_lines(words: Words) -> np.ndarray:
    rows = len(words.row_starts) - 1
    breaks = np.flatnonzero(np.frombuffer(words.data.translate(_IS_BREAK), np.int8))
    starts = np.unique(np.concatenate([words.row_starts[:-1], breaks + 1]))
    starts = starts[starts < len(words.data)]
    row = np.searchsorted(words.row_starts, starts, side="right") - 1
    ends = np.minimum(np.append(starts[1:], len(words.data)), words.row_starts[row + 1])
    # A line ends before its line feed; only the last one of a text may have none.
    ends = ends - (np.frombuffer(words.data, np.uint8)[ends - 1] == 0x0A) if len(ends) else ends
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    lines, row = words.hashes(starts[full], ends[full]), row[full]
    distinct = np.unique(_keys(row, lines))
    return np.bincount(row, minlength=rows) - np.bincount((distinct >> np.uint64(52)).astype(np.int64), minlength=rows)


def _repeated_words(words: Words) -> np.ndarray:
    runs, first = shingle_hashes(words.hashes(), words.first, 3)
    n = words.per_row
    row = np.repeat(np.arange(len(n)), np.diff(first))
    keys = _keys(row, runs)
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    at = np.flatnonzero(twice)
    at = at - first[row[at]] + words.first[row[at]]
    hit = np.zeros(len(words.starts) + 2, bool)
    hit[at] = hit[at + 1] = hit[at + 2] = True
    return np.diff(np.append(0, np.cumsum(hit))[words.first])


def _keys(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (row.astype(np.uint64) << np.uint64(52)) | (hashes >> np.uint64(12))
