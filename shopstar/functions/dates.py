"""Date expressions: cart purchase dates, birth dates and calendar parts.

All parsing uses the `try_` family, so malformed input yields null instead of
failing the job under ANSI mode, and epoch seconds are turned into days
arithmetically so that the session time zone plays no part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstar.functions.text import col_of, strip

_EPOCH_SECONDS = r"^[0-9]{9,10}\z"
_TIME = r"(?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?"
_OFFSET = r"(?:Z|[+-](?:0[0-9]|1[0-8])(?::?[0-5][0-9])?)"
_ISO = rf"^([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})(?:[ T]{_TIME})?{_OFFSET}?\z"
_DASHED_DAY_MONTH = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z"
_SLASHED_DAY_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
_SLASHED_YEAR_FIRST = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z"
_COMPACT = r"^[0-9]{8}\z"
_MONTH_DAY_YEAR = r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}\z"
_DAY_MONTH_YEAR = r"^[0-9]{1,2} [A-Za-z]+ [0-9]{4}\z"
_YEAR_MONTH_DAY = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def epoch_seconds_to_date(seconds: Column) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def parse_transaction_date(c: Column | str) -> Column:
    """Read a cart purchase date written in any of the accepted forms.

    Accepted, after stripping surrounding white space: 9 or 10 digits as UTC
    epoch seconds; yyyy-MM-dd alone or followed by a time (after a space or
    T) with an optional Z or offset, giving the date as written; M-d-yyyy,
    else d-M-yyyy; d/M/yyyy; yyyy/M/d; yyyyMMdd; 'March 5, 2024',
    'Mar 5, 2024' and '5 Mar 2024'. Anything else, impossible dates
    included, gives null.
    """
    s = strip(col_of(c))
    return (
        F.when(s.rlike(_EPOCH_SECONDS), epoch_seconds_to_date(s.cast("bigint")))
        .when(s.rlike(_ISO), F.try_to_date(F.regexp_extract(s, _ISO, 1), "yyyy-M-d"))
        .when(
            s.rlike(_DASHED_DAY_MONTH),
            F.coalesce(F.try_to_date(s, "M-d-yyyy"), F.try_to_date(s, "d-M-yyyy")),
        )
        .when(s.rlike(_SLASHED_DAY_FIRST), F.try_to_date(s, "d/M/yyyy"))
        .when(s.rlike(_SLASHED_YEAR_FIRST), F.try_to_date(s, "yyyy/M/d"))
        .when(s.rlike(_COMPACT), F.try_to_date(s, "yyyyMMdd"))
        .when(
            s.rlike(_MONTH_DAY_YEAR),
            F.coalesce(F.try_to_date(s, "MMMM d, yyyy"), F.try_to_date(s, "MMM d, yyyy")),
        )
        .when(s.rlike(_DAY_MONTH_YEAR), F.try_to_date(s, "d MMM yyyy"))
    )


def parse_birth_date(c: Column | str) -> Column:
    """Read a birth date written year-month-day with one- or two-digit parts."""
    s = strip(col_of(c))
    return F.when(s.rlike(_YEAR_MONTH_DAY), F.try_to_date(s, "yyyy-M-d"))


# Extra forms tried by the free-form fallback, in order, after the accepted
# forms of parse_transaction_date: full month names with the day first, a
# month name with a dot or without a comma, year first with a month name,
# dotted dates, two-digit years (day first, else month first) and month-only
# dates (first of the month). A weekday name and a time of day are removed
# before these are tried.
FREE_FORM_PATTERNS = [
    "d MMMM yyyy",
    "d MMMM, yyyy",
    "MMMM d yyyy",
    "MMM d yyyy",
    "MMM. d, yyyy",
    "d MMM, yyyy",
    "yyyy MMMM d",
    "d.M.yyyy",
    "yyyy.M.d",
    "d/M/yy",
    "M/d/yy",
    "MMMM yyyy",
    "MMM yyyy",
    "yyyy-MM",
]

_ORDINAL = r"(?i)([0-9])(st|nd|rd|th)\b"
_TIME_OF_DAY = rf"(?i)(?:^|,?\s+(?:at\s+)?){_TIME}(?:\s*[ap]m)?(?:\s*{_OFFSET}|\s+(?:UTC|GMT))?(?=\s|$)"
_DASHED_MONTH_NAME = r"[-/]([A-Za-z]{3,9})[-/]"
_WEEKDAY = r"(?i)^(mon|tue|wed|thu|fri|sat|sun)[a-z]*\.?,?\s+"


def parse_free_form_date(c: Column | str) -> Column:
    """Best-effort reading of a date written as a person might write it.

    Tries the accepted forms first, then the extra patterns above on the text
    with ordinal suffixes removed, single spaces and title-cased words, and
    finally a leading ISO date followed by words.
    """
    s = strip(col_of(c))
    tidy = F.regexp_replace(F.regexp_replace(s, _WEEKDAY, ""), _ORDINAL, "$1")
    tidy = F.regexp_replace(F.regexp_replace(tidy, _TIME_OF_DAY, " "), _DASHED_MONTH_NAME, " $1 ")
    tidy = F.btrim(F.regexp_replace(tidy, r"(?i)\bsept\b", "Sep"))
    tidy = F.initcap(F.regexp_replace(tidy, r"\s+", " "))
    tries = [parse_transaction_date(s), parse_transaction_date(tidy)]
    tries += [F.try_to_date(tidy, p) for p in FREE_FORM_PATTERNS]
    tries.append(
        F.try_to_date(F.regexp_extract(s, r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})[ ,;]+[A-Za-z(]", 1), "yyyy-M-d")
    )
    return F.coalesce(*tries)


def calendar_parts(date: Column | str) -> dict[str, Column]:
    d = col_of(date)
    return {"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)}
