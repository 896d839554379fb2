"""Finding anchor links in fetched HTML pages.

Anchors are found the way an HTML parser sees them: comments and the
contents of ``script`` and ``style`` elements are not markup, tag and
attribute names are case-insensitive, and ``href`` may be quoted with
double or single quotes or not at all.  One pattern reads the page from left to
right, a whole piece of markup at a time.  Pattern matching runs in the JVM;
only the decoding of character references (``&amp;``, ``&#x41;``, named
references) is done by Python's ``html.unescape``, one vectorized call per
page on that page's list of hrefs.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# One attribute of a start tag: its name, then perhaps a value in double quotes, in
# single quotes or bare.  Possessive quantifiers keep long tags from recursing.
_ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+))?+"""
_ATTRIBUTES = rf"(?:[\s/]++|{_ATTRIBUTE})*+"

# The next piece of markup, whole, so that nothing inside it is taken for markup of its
# own: a comment, a script or style element (both run to the end if they aren't closed),
# an anchor with its attributes (group 2), any other tag, or a declaration.
_MARKUP = "(?is)" + "|".join((
    r"<!--.*?(?:--\s*+>|\z)",
    rf"<(script|style)(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1\s*+>|\z)",
    rf"<a(?=[\s/>])({_ATTRIBUTES})>",
    rf"<[a-z][^\s/>]*+{_ATTRIBUTES}>",
    r"<[/!?][^>]*+>"))
_HREF = r"""(?is)^href(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(.*+)))?+$"""


def unescape_all(values: Column) -> Column:
    """Decode character references in every string of an array column.

    The function is defined here rather than at module level so that it is
    shipped to the Python workers by value and needs no package import there.
    """
    def unescape_each(hrefs: pd.Series) -> pd.Series:
        return hrefs.map(lambda xs: None if xs is None else [html.unescape(x) for x in xs])

    return F.pandas_udf(unescape_each, "array<string>")(values)


def anchor_hrefs(html_col: str | Column = "html") -> Column:
    """Decoded href values of a page's anchors in document order.

    Anchors without an href are skipped; a null page gives null.
    """
    page = F.col(html_col) if isinstance(html_col, str) else html_col
    tags = F.filter(F.regexp_extract_all(page, F.lit(_MARKUP), 2), lambda t: t != "")
    # The first attribute named href counts; text like it inside another value doesn't.
    hrefs = F.transform(tags, lambda t: F.get(F.filter(
        F.regexp_extract_all(t, F.lit(_ATTRIBUTE), 0), lambda x: x.rlike(_HREF)), 0))
    raw = F.transform(F.filter(hrefs, lambda x: x.contains("=")), lambda x: F.concat(
        *[F.regexp_extract(x, _HREF, i) for i in (1, 2, 3)]))
    return unescape_all(raw)
