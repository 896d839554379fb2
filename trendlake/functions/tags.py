"""Tags, request tokens and the eight ranking metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Request metric names and the feed column each one ranks by.
METRICS: dict[str, str] = {
    "7d_favorites": "num_favorites_7d",
    "14d_favorites": "num_favorites_14d",
    "28d_favorites": "num_favorites_28d",
    "7d_comments": "num_comments_7d",
    "14d_comments": "num_comments_14d",
    "28d_comments": "num_comments_28d",
    "total_votes": "total_votes",
    "total_comments": "total_comments",
}

# Runs of Unicode white space (tab, new line, U+00A0, U+3000, ...).
_WHITE_SPACE = r"(?U)\s+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_tags(c: str | Column = "_Tags") -> Column:
    """``<a><b>`` to ``[a, b]`` by position.

    Drops the first and last character without checking them and splits the
    rest on the exact text ``><``, keeping order, case and repeats.  Null
    stays null; ``""``, ``"<>"`` and one-character strings give ``[""]``.
    """
    s = _col(c)
    inner = F.substring(s, F.lit(2), F.greatest(F.length(s) - 2, F.lit(0)))
    return F.split(inner, "><", -1)


def distinct_tags(tags: str | Column = "tags") -> Column:
    """The distinct non-empty elements of a parsed tag list, in first-seen order."""
    return F.filter(F.array_distinct(_col(tags)), lambda t: t != F.lit(""))


def query_tokens(c: str | Column = "tag_text") -> Column:
    """Lower-case typed tag text and split it on runs of Unicode white space.

    Lower-casing is full Unicode (``İ`` becomes ``i`` plus U+0307).  Empty
    pieces are dropped, so null, empty or blank text gives ``[]``; repeats
    and characters such as ``+ # . -`` stay.
    """
    text = F.lower(F.coalesce(_col(c), F.lit("")))
    return F.filter(F.split(text, _WHITE_SPACE, -1), lambda t: t != F.lit(""))


def has_all_tags(tags: str | Column, wanted: str | Column) -> Column:
    """True when every wanted token is an exact element of ``tags``.

    Matching is whole-element (``java`` never matches ``javascript``).  With
    no tokens the result is true even for null tags; with tokens, null tags
    give null, which a filter drops.
    """
    t = _col(tags)
    return F.forall(_col(wanted), lambda w: F.array_contains(t, w))


def metric_column(name: str) -> Column:
    """The feed column one metric name ranks by; unknown names raise."""
    try:
        return F.col(METRICS[name])
    except (KeyError, TypeError):
        raise ValueError(
            f"unknown metric {name!r}; expected one of {', '.join(METRICS)}") from None


def is_valid_metric(c: str | Column = "metric") -> Column:
    """True when the metric text is exactly one of the eight names (null is not)."""
    return F.coalesce(_col(c).isin(list(METRICS)), F.lit(False))


def metric_value(metric: str | Column = "metric") -> Column:
    """Per row, the value of the feed column named by a metric column."""
    m = _col(metric)
    expr = None
    for name, column in METRICS.items():
        expr = (F.when(m == name, F.col(column)) if expr is None
                else expr.when(m == name, F.col(column)))
    return expr
