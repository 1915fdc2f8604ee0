"""Missing-value tokens and the text-to-integer coercion of review fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The strings that the review files use for a missing value (the usual CSV
# reader defaults).  A field equal to one of them, exactly, is missing.
MISSING_TOKENS = [
    "",
    "N/A",
    "NA",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

# Unicode white space (the White_Space property), as a regex class body that
# both Java regexes and RE2 accept.
WS = r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

# The same characters as plain text.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

# A plain decimal number with optional sign and surrounding white space.
DECIMAL_PATTERN = rf"^[{WS}]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[{WS}]*$"


def missing_to_null(col: Column | str) -> Column:
    """Null when the value is exactly one of ``MISSING_TOKENS``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def coerce_int(col: Column | str) -> Column:
    """Text flag or number to int: true/false in any case give 1/0, a decimal
    number is truncated toward zero, null and anything else give 0."""
    c = F.col(col) if isinstance(col, str) else col
    low = F.lower(c)
    stripped = F.regexp_replace(c, rf"^[{WS}]+|[{WS}]+$", "")
    as_number = F.when(
        c.rlike(DECIMAL_PATTERN),
        stripped.try_cast("double").try_cast("int"),
    )
    return (
        F.when(low == "true", F.lit(1))
        .when(low == "false", F.lit(0))
        .otherwise(F.coalesce(as_number, F.lit(0)))
        .cast("int")
    )
