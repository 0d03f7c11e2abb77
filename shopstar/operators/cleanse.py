"""User field cleansers and the address flattening.

Validation checks read the raw value of the row and normalizations rewrite
it; both are plain column expressions, so a whole cleaning chain compiles to
one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar.functions.dates import parse_birth_date
from shopstar.functions.text import EMAIL_PATTERN, NAME_PATTERN, capitalize, strip

ADDRESS_FIELDS = ["city", "state", "country"]

# Optional profile fields that are stripped, with their case kept.
OPTIONAL_TEXT_FIELDS = [
    "image", "bloodGroup", "eyeColor", "ip", "macAddress", "university", "userAgent", "role",
]
# Fields stripped by the optional-field trim: the profile texts plus the
# company tax number and the address parts.
TRIMMED_FIELDS = OPTIONAL_TEXT_FIELDS + ["cnpj"] + ADDRESS_FIELDS

# Whole-value replacements applied to the lowered gender.
GENDER_WORDS = {"m": "male", "f": "female"}


def flatten_address(df: DataFrame) -> DataFrame:
    """Copy address.city/state/country to top-level columns; row count unchanged."""
    return df.withColumns({f: F.col("address").getField(f) for f in ADDRESS_FIELDS})


def person_name_ok(c: str) -> Column:
    """A first or last name: not blank, raw length >= 2, letters and spaces only."""
    raw = F.col(c)
    return (
        raw.isNotNull()
        & (strip(raw) != F.lit(""))
        & (F.length(raw) >= 2)
        & raw.rlike(NAME_PATTERN)
    )


def maiden_name_ok() -> Column:
    """Null, empty, or letters and spaces only (no minimum length)."""
    raw = F.col("maidenName")
    return raw.isNull() | (raw == F.lit("")) | raw.rlike(NAME_PATTERN)


def tidy_name(c: str) -> Column:
    return capitalize(strip(F.col(c)))


def gender_word() -> Column:
    g = F.lower(strip(F.col("gender")))
    expr = g
    for letter, word in GENDER_WORDS.items():
        expr = F.when(g == F.lit(letter), F.lit(word)).otherwise(expr)
    return expr


def phone_ok() -> Column:
    return F.coalesce(strip(F.col("phone")).startswith("+"), F.lit(False))


def clean_email_value() -> Column:
    return F.lower(strip(F.col("email")))


def email_ok() -> Column:
    return F.coalesce(clean_email_value().rlike(EMAIL_PATTERN), F.lit(False))


def birth_date_value() -> Column:
    return parse_birth_date(F.col("birthDate"))


def normalized_user_columns(present_columns: list[str]) -> dict[str, Column]:
    """Rewrites of every normalized user field, for the fields present."""
    out: dict[str, Column] = {
        "firstName": tidy_name("firstName"),
        "lastName": tidy_name("lastName"),
        "maidenName": tidy_name("maidenName"),
        "gender": gender_word(),
        "phone": strip(F.col("phone")),
        "username": F.lower(strip(F.col("username"))),
        "email": clean_email_value(),
        "birthDate": birth_date_value(),
    }
    for c in TRIMMED_FIELDS:
        if c in present_columns:
            out[c] = strip(F.col(c).cast("string"))
    return {k: v for k, v in out.items() if k in present_columns}
