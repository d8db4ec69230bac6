"""String rules as native Spark column expressions.

All of these stay inside the JVM (regexes, `lower`, `length`), so they run in
whole-stage code generation and never ship rows to Python.

White space follows Python's definition: the 29 code points for which
`str.isspace()` is true. Java's `\\s` knows only six of them and Spark's `trim`
only the ASCII space, so the class is spelled out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's white space: \t \n \v \f \r, the four information separators,
# space, NEL, no-break space, Ogham space, the en quad .. hair space block,
# line and paragraph separators, narrow no-break, medium math and ideographic space.
WS = (
    r"[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
NON_WS = WS.replace("[", "[^", 1)
# What a text must hold for normalizing to do more than trim it: a bracket, or white space other than single ASCII spaces.
_UNEVEN = WS.replace("[", r"[\[(", 1).replace(r"-\x{20}", r"-\x{1f}") + "|  "
# The same 29 code points as a plain string, for `btrim`.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove white space at both ends (Python's `str.strip()`); null stays null."""
    return F.btrim(col(c), F.lit(WS_CHARS))


def normalize(c: str | Column) -> Column:
    """One pass of the text normalization.

    null becomes ''; every run of white space becomes one space; numeric
    footnotes such as `[12]` are removed (any Unicode digits); any parenthesis
    whose text contains 'edit' in any case is removed; the result is trimmed.
    The pass is not idempotent: 'Red [1] fox' keeps two spaces.
    Most texts are only trimmed, which one search finds out.
    """
    plain = F.coalesce(col(c), F.lit(""))
    s = F.regexp_replace(plain, WS + "+", " ")
    s = F.regexp_replace(s, r"\[\p{Nd}+\]", "")
    s = F.regexp_replace(s, r"(?iu)\([^)]*edit[^)]*\)", "")
    return F.trim(F.when(plain.rlike(_UNEVEN), s).otherwise(plain))


def word_count(c: str | Column) -> Column:
    """Number of maximal runs of non-white-space characters; null counts as ''."""
    return F.regexp_count(F.coalesce(col(c), F.lit("")), F.lit(NON_WS + "+")).cast("bigint")


def char_count(c: str | Column) -> Column:
    """Length in code points; null counts as ''."""
    return F.length(F.coalesce(col(c), F.lit(""))).cast("bigint")


def is_compound(c: str | Column) -> Column:
    """True when the text holds an ASCII space or a hyphen; false for null."""
    s = col(c)
    return F.coalesce(s.contains(" ") | s.contains("-"), F.lit(False))


def non_empty(c: str | Column) -> Column:
    """Python truthiness of an optional string: not null and not ''."""
    return F.coalesce(col(c) != F.lit(""), F.lit(False))


def is_placeholder(c: str | Column, placeholders) -> Column:
    """True when the lower-cased text is one of the placeholders."""
    return F.coalesce(F.lower(col(c)).isin(list(placeholders)), F.lit(False))


def contains_any(c: str | Column, terms) -> Column:
    """True when the text contains any of the literal terms; false for null.

    One search for all terms, so that the text, often a lower-cased one, is worked out once.
    """
    if not terms:
        return F.lit(False)
    return F.coalesce(col(c).rlike("|".join(java_literal(t) for t in terms)), F.lit(False))


def url_quote(c: str | Column) -> Column:
    """Percent-encode UTF-8 bytes, keeping only A-Z a-z 0-9 _ . - ~.

    Spark's `url_encode` is form encoding: it writes a space as '+', keeps '*'
    and encodes '~'. Three replacements turn it into strict percent-encoding.
    Any '+' in the input is already '%2B', so every '+' left is a space.
    """
    s = F.url_encode(col(c))
    s = F.replace(s, F.lit("+"), F.lit("%20"))
    s = F.replace(s, F.lit("*"), F.lit("%2A"))
    return F.replace(s, F.lit("%7E"), F.lit("~"))


def html_escape(c: str | Column) -> Column:
    """Escape & < > " ' for HTML text and attribute values."""
    s = F.replace(col(c), F.lit("&"), F.lit("&amp;"))
    s = F.replace(s, F.lit("<"), F.lit("&lt;"))
    s = F.replace(s, F.lit(">"), F.lit("&gt;"))
    s = F.replace(s, F.lit('"'), F.lit("&quot;"))
    return F.replace(s, F.lit("'"), F.lit("&#x27;"))


def java_literal(s: str) -> str:
    """A Java regex matching the literal text `s`."""
    return r"\Q" + s.replace(r"\E", r"\E\\E\Q") + r"\E"
