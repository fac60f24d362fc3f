"""Text expressions: matching, joined lists, names and zip codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketflow import rules


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def matches(c, pattern: str) -> Column:
    """Regex test where a NULL value never matches (false, not NULL)."""
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))


def contains(c, text: str) -> Column:
    """Case-sensitive substring test; NULL never matches."""
    return F.coalesce(_col(c).contains(text), F.lit(False))


def is_in(c, values: Sequence[str]) -> Column:
    """Exact membership; NULL is never a member."""
    return F.coalesce(_col(c).isin(list(values)), F.lit(False))


def or_token(c, token: str = rules.NULL_TOKEN) -> Column:
    """The value, or the missing-value token when it is NULL."""
    return F.coalesce(_col(c), F.lit(token))


def collect_ordered(order: Sequence, value, where: Column | None = None) -> Column:
    """Aggregate: values sorted by the order columns, as an array.

    Rows not satisfying `where` are skipped. The order columns must identify a
    row's position (for case tables: filing_year, then id).
    """
    item = F.struct(*[_col(o) for o in order], _col(value).alias("v"))
    if where is not None:
        item = F.when(where, item)
    return F.transform(F.array_sort(F.collect_list(item)), lambda x: x["v"])


def join_list(values: Column, distinct: bool = False, sep: str = rules.LIST_SEPARATOR) -> Column:
    """Join an array with the separator; first occurrences only when distinct.

    An empty array gives NULL, so a case without such rows stays NULL.
    """
    if distinct:
        values = F.array_distinct(values)
    return F.when(F.size(values) > 0, F.array_join(values, sep))


def last_word(c) -> Column:
    """Text after the last single space (all of it when there is none)."""
    return F.substring_index(_col(c), " ", -1)


def split_head_name(c) -> list[Column]:
    """Split joined names at ', ' or '; ' into head last, head first and the rest.

    Missing parts are empty strings; a NULL input gives three NULLs.
    """
    parts = F.split(_col(c), rules.NAME_SPLIT, 3)
    out = []
    for i in range(3):
        out.append(F.when(_col(c).isNotNull(), F.coalesce(F.get(parts, i), F.lit(""))))
    return out


def title_case(c) -> Column:
    """Capitalise each run of letters: every letter after a non-letter is upper case.

    `initcap` only restarts after spaces, so O'BRIEN-SMITH would become
    O'brien-smith; this gives O'Brien-Smith.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    return F.array_join(
        F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))),
        "",
    )


def trim_unicode(c) -> Column:
    """Strip leading and trailing white space, no-break spaces included."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def squeeze_spaces(c) -> Column:
    """Trim and turn every run of white space (no-break spaces included) into one space."""
    return trim_unicode(F.regexp_replace(_col(c), r"(?U)\s+", " "))
