"""Text rules of the search service, as column expressions.

Surrounding white space is what Python's str.strip removes: ASCII blanks and control
separators plus the Unicode spaces (no-break space, ideographic space, ...). Spark's trim
removes only the ASCII space, so stripping uses this explicit class instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts, as a Java regex character class.
PY_SPACE = (r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\x{1680}\x{2000}-\x{200A}"
            r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

# A plain decimal number: optional sign, digits, optional fraction ('2004', '2004.0', '-3.5').
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# An optionally signed run of ASCII digits with optional surrounding white space.
SIGNED_INTEGER = rf"^{PY_SPACE}*[+-]?[0-9]+{PY_SPACE}*$"

# A number as Python's float() reads it: sign, digits with optional fraction or a fraction
# alone, optional exponent, or nan / inf / infinity in any case; white space around it.
FLOAT_TEXT = (rf"^{PY_SPACE}*[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
              rf"|(?i:nan|inf|infinity)){PY_SPACE}*$")


def strip_space(c: Column) -> Column:
    """Remove surrounding white space as Python's str.strip() does."""
    return F.regexp_replace(c, rf"^{PY_SPACE}+|{PY_SPACE}+$", "")


def normalize_author(c: Column) -> Column:
    """Search text for authors: lower-cased (full Unicode) and stripped."""
    return strip_space(F.lower(c))


def is_plain_decimal(c: Column) -> Column:
    return c.rlike(PLAIN_DECIMAL)


def integer_part_of_year(c: Column) -> Column:
    """Integer part of a plain decimal year text ('2004.0' gives 2004); null otherwise."""
    whole = F.regexp_extract(c, r"^([+-]?[0-9]+)", 1)
    return F.when(is_plain_decimal(c), whole.try_cast("int"))


def year_text_is_numeric(c: Column) -> Column:
    """A year parameter is numeric when, with ',' and '.' deleted, it is a signed integer."""
    return F.translate(c, ",.", "").rlike(SIGNED_INTEGER)


def parse_year_value(c: Column) -> Column:
    """Year parameter as the service reads it: delete ',' and '.', then read an integer.

    '2.004' gives 2004 and '2004.0' gives 20040; anything else gives null.
    """
    cleaned = F.translate(c, ",.", "")
    return F.when(cleaned.rlike(SIGNED_INTEGER), strip_space(cleaned).try_cast("bigint"))


def year_value_text(c: Column) -> Column:
    """The integer of a year parameter as text, however long, without plus sign or leading zeros."""
    whole = strip_space(F.translate(c, ",.", ""))
    digits = F.regexp_replace(whole, r"^[+-]?0*(?=[0-9])", "")
    return F.when(year_text_is_numeric(c),
                  F.when(whole.startswith("-") & (digits != "0"), F.concat(F.lit("-"), digits)).otherwise(digits))


def rating_text_is_numeric(c: Column) -> Column:
    return F.replace(c, F.lit(","), F.lit(".")).rlike(FLOAT_TEXT)


def parse_rating_value(c: Column) -> Column:
    """Rating bound as the service reads it: ',' is a decimal point; nan and inf allowed.

    '4,3' gives 4.3, 'nan' NaN, '-inf' negative infinity; '4d', 'x' and '' give null.
    """
    text = strip_space(F.replace(c, F.lit(","), F.lit(".")))
    lowered = F.lower(text)
    unsigned = F.regexp_replace(lowered, r"^[+-]", "")
    negative = lowered.startswith("-")
    special = (F.when(unsigned == "nan", F.lit(float("nan")))
               .when(unsigned.isin("inf", "infinity"),
                     F.when(negative, F.lit(float("-inf"))).otherwise(F.lit(float("inf")))))
    return F.when(rating_text_is_numeric(c), F.coalesce(special, text.try_cast("double")))
