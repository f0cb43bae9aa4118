"""Subword tokens of whole text columns by two public tokenizer libraries.

Both vocabularies handled here never join a word with the space behind it, so a
text cut before single spaces gives the same tokens as the whole text. Natural
text repeats its words: each distinct piece of a batch is encoded once by the
library and its tokens are put back in every place, which is several times
faster than encoding the running text. Where a tokenizer never joins a word with
the marks behind it, these are cut off too, as more pieces are then alike. A
tokenizer for which the cut is not proven safe encodes each text in one go.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moodlens.llm.words import ALNUM, text_bytes

#: Longest piece that a Python worker remembers, in bytes: words repeat, uncut texts don't.
LONGEST_PIECE = 64
#: Most that a worker remembers, in bytes with the PIECE_BYTES that a lookup needs for each piece (its places in
#: the arrays, their copies and the hash table); then it forgets the rare ones.
MEMO_BYTES, PIECE_BYTES = 128_000_000, 200
#: Bytes of pieces that are encoded as one text.
JOINT_BYTES = 4_000

_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True
_ALNUM = np.frombuffer(ALNUM, bool) & (np.arange(256) < 0x80)
#: Marks that may be cut off a word's end, and how many of them at most.
MARKS, LONGEST_RUN = b'!"#$%&()*+,-./:;=?@[]', 4


def piece_starts(data: np.ndarray, row_starts: np.ndarray) -> np.ndarray:
    """Positions of single spaces between visible characters, where a text may be cut.

    The character in front is printable ASCII or an accented Latin letter, the
    one behind is printable ASCII or the first byte of one (lead bytes C3-C5).
    """
    at = np.flatnonzero(data[1:-1] == 0x20) + 1 if len(data) > 2 else np.zeros(0, np.int64)
    before, behind = data[at - 1], data[at + 1]
    accented = (data[np.maximum(at - 2, 0)] >= 0xC3) & (data[np.maximum(at - 2, 0)] <= 0xC5) & (before >= 0x80)
    at = at[(_VISIBLE[before] | accented) & (_VISIBLE[behind] | ((behind >= 0xC3) & (behind <= 0xC5)))]
    row = np.searchsorted(row_starts, at, side="right")
    return at[(at > row_starts[row - 1] + 1) & (at + 1 < row_starts[row])]


def mark_starts(data: np.ndarray, spaces: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Where marks begin that stand between an ASCII letter or digit and one of the `spaces`."""
    at = spaces.copy()
    for _ in range(LONGEST_RUN):
        at -= marks[data[at - 1]]
    return at[(at < spaces) & _ALNUM[data[at - 1]]]


class Tokens:
    """Token ids of several pieces: all ids end to end and how many each piece has."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        self.ids, self.lengths = ids, lengths

    @classmethod
    def of(cls, pieces: list[bytes]) -> Tokens:
        return cls(np.frombuffer(b"".join(pieces), np.uint32), np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4)

    @classmethod
    def joined(cls, parts: list[Tokens]) -> Tokens:
        return cls(np.concatenate([p.ids for p in parts]), np.concatenate([p.lengths for p in parts]))

    def __iter__(self) -> Iterator[bytes]:
        return (ids.tobytes() for ids in np.split(self.ids, np.cumsum(self.lengths)[:-1]))

    def take(self, which: np.ndarray) -> Tokens:
        lengths = self.lengths[which]
        origin = (np.cumsum(self.lengths) - self.lengths)[which] - (np.cumsum(lengths) - lengths)
        return Tokens(self.ids[np.repeat(origin, lengths) + np.arange(lengths.sum())], lengths)


class Encoder:
    """Token ids of text columns; `encode` is the library's call for a list of texts.

    What a worker remembers stays in Arrow and numpy arrays, a few dozen bytes for each piece.
    """

    #: For each byte, whether it is a mark that no token joins with a letter or digit before it.
    marks = np.zeros(256, bool)

    def __init__(self) -> None:
        self._remember(pa.array([], pa.large_string()), Tokens.of([]))

    def _remember(self, pieces: pa.LargeStringArray, tokens: Tokens) -> None:
        self._known, self._tokens, self._used = pieces, tokens, _room(pieces, tokens)
        self._uses = np.zeros(len(pieces), np.int32)

    def _forget_rare(self) -> None:
        """Keep the pieces that were looked up again at least twice, or none if they take over half of the room."""
        often = np.flatnonzero(self._uses > 1)
        self._remember(self._known.take(pa.array(often)), self._tokens.take(often))
        if self._used > MEMO_BYTES // 2:
            self._remember(self._known[:0], Tokens.of([]))

    @property
    def memo(self) -> list[str]:
        """The pieces that are remembered."""
        return self._known.to_pylist()

    def encode(self, texts: list[str]) -> list[bytes]:
        raise NotImplementedError

    def encode_pieces(self, pieces: pa.LargeStringArray) -> Tokens:
        return Tokens.of(self.encode(pieces.to_pylist()))

    def rows(self, column: pa.Array, ids: bool = True) -> tuple[np.ndarray | None, np.ndarray]:
        """(all ids end to end or None, number of ids per row) of a text column; null is empty."""
        data, row_starts = text_bytes(column)
        starts = row_starts[:-1][np.diff(row_starts) > 0]
        if self.cuts:
            raw, begins = np.frombuffer(data, np.uint8), np.zeros(len(data), bool)
            spaces = piece_starts(raw, row_starts)
            for at in (starts, spaces, mark_starts(raw, spaces, self.marks)):
                begins[at] = True
            starts = np.flatnonzero(begins)
        offsets = np.append(starts, len(data)).astype(np.int64)
        pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data))
        coded = pieces.dictionary_encode()
        tokens, which = self._distinct(coded.dictionary), coded.indices.to_numpy(zero_copy_only=False)
        total = np.append(0, np.cumsum(tokens.lengths[which]))
        per_row = np.diff(total[np.searchsorted(starts, row_starts)])
        return tokens.take(which).ids if ids else None, per_row

    def _distinct(self, pieces: pa.LargeStringArray | list[str]) -> Tokens:
        if isinstance(pieces, list):
            pieces = pa.array(pieces, pa.large_string())
        place = pc.fill_null(pc.index_in(pieces, value_set=self._known), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        new = place < 0
        self._uses[place[~new]] += 1
        place[new] = len(self._known) + np.arange(new.sum())
        missing = pieces.filter(pa.array(new))
        fresh = self.encode_pieces(missing)
        tokens = Tokens.joined([self._tokens, fresh]).take(place)
        short = pc.less_equal(pc.binary_length(missing), LONGEST_PIECE)
        kept, kept_tokens = missing.filter(short), fresh.take(np.flatnonzero(short.to_numpy(zero_copy_only=False)))
        added = _room(kept, kept_tokens)
        if self._used + added > MEMO_BYTES:
            self._forget_rare()
        self._known, self._tokens = pa.concat_arrays([self._known, kept]), Tokens.joined([self._tokens, kept_tokens])
        self._uses = np.append(self._uses, np.zeros(len(kept), np.int32))
        self._used += added
        return tokens


def _room(pieces: pa.LargeStringArray, tokens: Tokens) -> int:
    return (pc.sum(pc.binary_length(pieces)).as_py() or 0) + 4 * len(tokens.ids) + PIECE_BYTES * len(pieces)


class SentencePieces(Encoder):
    """A SentencePiece model, as its `encode` gives the tokens (no begin or end token)."""

    def __init__(self, path: str):
        import sentencepiece

        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        sample = "a1 b  c é"
        parts = [self.model.encode(x) for x in ("a1", "b  c", "é")]
        self.cuts = not any("▁" in n.lstrip("▁") for n in names) and self.model.encode(sample) == sum(parts, [])

    def encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(x, np.uint32).tobytes() for x in self.model.encode(texts, num_threads=1)]

    def encode_pieces(self, pieces: pa.LargeStringArray) -> Tokens:
        # The model itself puts a space in front of every text: the cut one is left out.
        # Only a text's first piece can begin with a space of its own, and it keeps it.
        return Tokens.of(self.encode([p[1:] if self.cuts and p[0] == " " and p[1:2].strip() else p for p in pieces.to_pylist()]))


class ByteLevel(Encoder):
    """A byte-level BPE of the tokenizers library, without added special tokens."""

    def __init__(self, path: str):
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tokenizers

        super().__init__()
        self.model = tokenizers.Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        split = spec.get("pre_tokenizer") or {}
        added = spec.get("added_tokens") or []
        self.cuts = (split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and not spec.get("normalizer")
                     and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in added))
        if self.cuts and split.get("use_regex", True):
            inside = "".join(t["content"] for t in added).encode()
            self.marks = np.isin(np.arange(256), [m for m in MARKS if m not in inside])
        self.bytes = np.zeros(self.model.get_vocab_size(), np.int64)
        for token, i in self.model.get_vocab().items():
            self.bytes[i] = len(token)
        for t in added:
            self.bytes[t["id"]] = len(t["content"].encode())

    def encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, np.uint32).tobytes() for x in self.model.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_pieces(self, pieces: pa.LargeStringArray) -> Tokens:
        """Pieces that begin with a single space and end in a visible character are joined to long
        texts; the byte lengths of the tokens tell where each piece ends."""
        if not self.cuts or not len(pieces):
            return super().encode_pieces(pieces)
        data, starts = text_bytes(pieces)
        raw, last = np.frombuffer(data, np.uint8), starts[1:] - 1
        second = raw[np.minimum(starts[:-1] + 1, last)]
        joint = (raw[starts[:-1]] == 0x20) & (_VISIBLE[second] | ((second >= 0xC3) & (second <= 0xC5))) & _VISIBLE[raw[last]]
        text, ends = text_bytes(pieces.filter(pa.array(joint)))
        order, lo = np.flatnonzero(joint), 0
        parts, places = [], []
        while lo < len(order):
            hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] + JOINT_BYTES, side="right")) - 1)
            ids = np.frombuffer(self.encode([text[ends[lo]:ends[hi]].decode()])[0], np.uint32)
            reach, stops = np.cumsum(self.bytes[ids]), ends[lo + 1:hi + 1] - ends[lo]
            counts = np.searchsorted(reach, stops) + 1
            if reach[-1] == stops[-1] and (reach[counts - 1] == stops).all():
                parts.append(Tokens(ids, np.diff(counts, prepend=0)))
                places.append(order[lo:hi])
            else:
                joint[order[lo:hi]] = False
            lo = hi
        rest = np.flatnonzero(~joint)
        parts.append(super().encode_pieces(pieces.take(pa.array(rest))))
        return Tokens.joined(parts).take(np.argsort(np.concatenate([*places, rest])))


_open: dict[str, Encoder] = {}


def open_encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, loaded once per Python worker."""
    if path not in _open:
        _open[path] = (SentencePieces if path.endswith(".model") else ByteLevel)(path)
    return _open[path]
