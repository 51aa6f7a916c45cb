"""String column expressions: white-space stripping, case-insensitive search,
symbol and exchange normalisation, code-point signatures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts (29 code points): tab, LF, VT,
# FF, CR, U+001C..U+001F, space, U+0085, U+00A0, U+1680, U+2000..U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000. The zero-width space U+200B is not
# among them and survives stripping.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c) -> Column:
    """Remove the 29 white-space characters from both ends."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def contains_ignore_case(c, needle: str) -> Column:
    """True when the upper-cased string contains the upper-cased needle."""
    return F.upper(_col(c)).contains(needle.upper())


def is_error_line(c) -> Column:
    """A log line mentions an error when its upper-case form contains ERROR."""
    return contains_ignore_case(c, "ERROR")


def normalize_exchange(c) -> Column:
    """Venue names compare trimmed and lower-cased."""
    return F.lower(strip_whitespace(c))


def normalize_symbol(c) -> Column:
    """Tickers compare trimmed and upper-cased; NULL stays NULL."""
    return F.upper(strip_whitespace(c))


def code_points(c) -> Column:
    """The string as an array of single-code-point strings."""
    return F.split(_col(c), F.lit(""))


def sorted_code_points(c) -> Column:
    """Code points sorted ascending (binary order equals code-point order in UTF-8)."""
    return F.array_sort(code_points(c))


def anagram_signature(c) -> Column:
    """The code points of a string sorted ascending and joined: equal for anagrams."""
    return F.array_join(sorted_code_points(c), "")


def is_anagram(s, t) -> Column:
    """Same code points with the same multiplicities; NULL when either side is NULL."""
    return (F.length(_col(s)) == F.length(_col(t))) & (
        sorted_code_points(s) == sorted_code_points(t))


def code_point_length(c) -> Column:
    """Length in Unicode code points (Spark counts characters, not bytes)."""
    return F.length(_col(c))
