"""Topic, language and date predicates for selecting posts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that bound a whole word: anything but Unicode letters, digits and underscore.
WORD_CHAR = r"\p{L}\p{N}_"
DEFAULT_TERMS = ("kovra",)
DEFAULT_LANGUAGES = ("en",)
_META = set(r"\.^$|?*+()[]{}-/")


def escape_literal(term: str) -> str:
    """Escape a term so every character matches itself (no pattern syntax)."""
    return "".join("\\" + ch if ch in _META else ch for ch in term)


def term_pattern(terms: Sequence[str], unicode_case: bool = False) -> str:
    """Regex that finds any term as a whole word, ignoring case.

    A term must be bounded by a non-word character or an end of the text on
    both sides. Without `unicode_case` the same pattern runs in Spark and
    DuckDB (no look-around); Spark adds Java's Unicode case folding.
    """
    alts = "|".join(escape_literal(t) for t in terms)
    flags = "(?iu)" if unicode_case else "(?i)"
    return rf"{flags}(^|[^{WORD_CHAR}])({alts})([^{WORD_CHAR}]|$)"


def holds_term(text: Column, terms: Sequence[str]) -> Column:
    """True when the text holds any of the terms as a whole word (NULL text: false)."""
    if not terms:
        return F.lit(False)
    return F.coalesce(text.rlike(term_pattern(terms, unicode_case=True)), F.lit(False))


def holds_each_term(text: Column, term: str) -> Column:
    return holds_term(text, [term])


def lang_in(lang: Column, languages: Sequence[str]) -> Column:
    """Language filter; a NULL language never matches."""
    return F.coalesce(lang.isin(list(languages)), F.lit(False))


def before_date(ts: Column, until: str | dt.date | None) -> Column:
    """created_at before `until` at 00:00 UTC; no bound when `until` is None or ''."""
    if until is None or until == "":
        return F.lit(True)
    day = until if isinstance(until, dt.date) else dt.date.fromisoformat(str(until))
    bound = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return F.coalesce(ts < F.lit(bound), F.lit(False))


def is_decimal_id(id_str: Column) -> Column:
    return F.coalesce(id_str.rlike(r"^[0-9]+\z"), F.lit(False))


def numeric_id(id_str: Column) -> Column:
    """An all-digit id as an exact decimal (ids are unsigned 64-bit, beyond bigint)."""
    return F.when(is_decimal_id(id_str), id_str.cast("decimal(38,0)"))
