"""Text rules as Spark column expressions.

All run inside whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow import config

# Characters with the Unicode White_Space property, as one regex class.
WHITE_SPACE = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# An id shaped as 8-4-4-4-12 hexadecimal digits.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

# An email: one @, a local part without white space, and a domain of two or
# more dot-separated labels of letters, digits and hyphens.
EMAIL_PATTERN = r"^[^@\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+\z"


def strip_ws(col: Column | str) -> Column:
    """Remove Unicode white space at both ends (tabs and no-break spaces included)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def chars(col: Column) -> Column:
    """Length in code points."""
    return F.char_length(col)


def is_uuid(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(UUID_PATTERN), F.lit(False))


def is_valid_email(col: Column | str) -> Column:
    """True for a well-formed email of at most 160 code points; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return (chars(c) <= config.MAX_EMAIL_CHARS) & c.rlike(EMAIL_PATTERN)


def contains_ci(col: Column, term: str) -> Column:
    """Case-insensitive literal substring test; %, _ and backslash are plain characters."""
    return F.coalesce(F.contains(F.lower(col), F.lit(term.lower())), F.lit(False))


def problems(*checks: tuple[str, Column]) -> Column:
    """An array of the names whose check is true, in the order given."""
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
        lambda x: x.isNotNull(),
    )


def phone_number(phone: Column) -> Column:
    """A phone's digits, with the country code 91 in front of a bare ten-digit number."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) == 10, F.concat(F.lit("91"), digits)).otherwise(digits)
