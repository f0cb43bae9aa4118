"""Text rules as Column -> Column expressions.

All rules are built-in Spark expressions (regexes, array higher-order
functions), so they run inside the JVM on whole columns, batch or streaming,
with no Python in the row path.

The patterns below are the collector's and the tokenizer's rules,
character for character; they are written in a form that both Java regexes
(Spark) and RE2 (DuckDB, used by the tests) accept.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the collector's trim sees it (Unicode-aware), as a character class body.
WS = r"\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}"
# Emoji ranges the collector deletes; the first range also covers CJK text.
EMOJI = r"[\x{24C2}-\x{1F251}\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}\x{1F910}-\x{1F9FF}]+"
# A link: a run of letters in the range A-z (six punctuation marks included), '://', then up to white space.
LINK = r"[A-z]+://[^" + WS + r"]*"
# Mentions and hashtags: the sign followed by Unicode letters, digits or underscores.
MENTION = r"@[\p{L}\p{N}_]+"
HASHTAG = r"#[\p{L}\p{N}_]+"
# Leading and trailing white space.
TRIM = r"^[" + WS + r"]+|[" + WS + r"]+\z"
# The trainer's tokenizer: non-ASCII characters, lower-case http(s) URLs, ASCII punctuation.
NON_ASCII = r"[^\x00-\x7F]"
HTTP_URL = r"https?://[!$-_a-z]+"
PUNCT = r"[!-/:-@\[-`{-~]"
# ASCII white space the tokenizer splits on.
ASCII_WS = r"[ \t\n\x0B\f\r]+"
# Runs of ASCII letters, used by the labeller and the lexicon scorer.
LETTER_RUN = r"[A-Za-z]+"
# Short words starting with 'x' that the labeller drops (remains of byte escapes).
SHORT_X_WORD = r"^x.?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_newlines(c: Column | str) -> Column:
    """Delete line feeds, joining the neighbouring words."""
    return F.replace(_col(c), F.lit("\n"), F.lit(""))


def strip_emoji(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), EMOJI, "")


def strip_links(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), LINK, "")


def strip_mentions(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), MENTION, "")


def strip_hashtags(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), HASHTAG, "")


def strip_entity(c: Column | str) -> Column:
    """Delete the literal '&amp;' only; other entities stay."""
    return F.replace(_col(c), F.lit("&amp;"), F.lit(""))


def trim_unicode(c: Column | str) -> Column:
    """Trim Unicode white space (not only spaces, unlike Spark's trim)."""
    return F.regexp_replace(_col(c), TRIM, "")


def cleanse(c: Column | str) -> Column:
    """The collector's cleansing, in its order: line feeds, emoji, links,
    mentions, hashtags, '&amp;', then trim. Inner runs of spaces stay."""
    out = strip_newlines(c)
    out = strip_emoji(out)
    out = strip_links(out)
    out = strip_mentions(out)
    out = strip_hashtags(out)
    out = strip_entity(out)
    return trim_unicode(out)


def letter_runs(c: Column | str) -> Column:
    """Maximal runs of ASCII letters, lower-cased, as an array (NULL for NULL)."""
    return F.transform(F.regexp_extract_all(_col(c), F.lit(LETTER_RUN), 0), lambda w: F.lower(w))


def letters_only(c: Column | str) -> Column:
    """Lower-case ASCII words joined by single spaces, short x-words dropped."""
    words = F.filter(letter_runs(c), lambda w: ~w.rlike(SHORT_X_WORD))
    return F.array_join(words, " ")


def model_text(c: Column | str) -> Column:
    """The tokenizer's text stage: ASCII only, URLs removed, punctuation to spaces, lower case."""
    out = F.regexp_replace(_col(c), NON_ASCII, "")
    out = F.regexp_replace(out, HTTP_URL, "")
    out = F.regexp_replace(out, PUNCT, " ")
    return F.lower(out)


def tokenize(c: Column | str, stop_words: Iterable[str]) -> Column:
    """The model's tokens: order and repeats kept, stop words and 1-character tokens dropped.

    `stop_words` is a bounded lookup list; with more than a handful of
    entries Spark turns the membership test into a hash-set lookup.
    """
    stops = sorted(set(stop_words))
    parts = F.split(model_text(c), ASCII_WS, -1)

    def keep(t: Column) -> Column:
        cond = F.length(t) > 1
        if stops:
            cond = cond & ~t.isin(stops)
        return cond

    return F.filter(parts, keep)


def split_spaces(c: Column | str) -> Column:
    """Split at every single space, keeping case and empty tokens."""
    return F.split(_col(c), " ", -1)


def split_lines(c: Column | str) -> Column:
    """Split at line feeds only, keeping empty and trailing lines."""
    return F.split(_col(c), "\n", -1)


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty or Unicode-white-space-only text."""
    c = _col(c)
    return c.isNull() | (trim_unicode(c) == F.lit(""))


def utf8_bytes(c: Column | str) -> Column:
    return F.octet_length(_col(c))


def utf8_prefix(c: Column | str, max_bytes: int) -> Column:
    """Longest prefix of whole characters that fits in `max_bytes` UTF-8 bytes.

    The byte cut is viewed as text without validation (a cast, not a
    decode), so a partial final character still counts as one character; the
    answer is then the longest of the text's prefixes of d, d-1, d-2 or
    d-3 characters (d = characters in the cut) that fits the byte limit.
    """
    c = _col(c)
    d = F.length(F.substring(F.encode(c, "UTF-8"), 1, max_bytes).cast("string"))
    options = []
    for back in range(4):
        prefix = F.substring(c, F.lit(1), F.greatest(d - back, F.lit(0)))
        options.append(F.when(F.octet_length(prefix) <= max_bytes, prefix))
    return F.when(F.octet_length(c) <= max_bytes, c).otherwise(F.coalesce(*options))
