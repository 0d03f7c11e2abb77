"""Text expressions: white-space stripping, capitalization and patterns.

Every expression here is a native Spark column expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when stripping or matching names: the
# characters for which Python's str.isspace() is true, written as a Java regex
# class.
WHITE_SPACE = (
    r"[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# A valid first, last or maiden name: ASCII letters, the Latin-1 range
# U+00C0-U+00FF (which includes the signs × and ÷) and white space.
NAME_PATTERN = r"^(?:[A-Za-z\x{c0}-\x{ff}]|" + WHITE_SPACE + r")+\z"

# A well-formed e-mail address after lower-casing.
EMAIL_PATTERN = r"^[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}\z"

# The same white space as a plain character set, for trimming.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs, newlines, NBSP included)."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE_CHARS))


def capitalize(c: Column | str) -> Column:
    """First character upper case, every other character lower case."""
    c = col_of(c)
    return F.concat(F.initcap(F.substring(c, 1, 1)), F.lower(F.substr(c, F.lit(2))))


def fits(c: Column | str, width: int) -> Column:
    """True when the text has at most `width` characters, trailing spaces ignored.

    Null text fits.
    """
    return F.coalesce(F.length(F.rtrim(col_of(c))) <= F.lit(width), F.lit(True))
