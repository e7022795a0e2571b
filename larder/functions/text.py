"""Missing-value handling and name normalization for manually entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"
REPLACEMENT_CHARACTER = "\ufffd"

# All code points with the Unicode White_Space property. Spark's default trim removes only ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Null markers written by spreadsheets and data tools. Matching is case-sensitive, with no trimming.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def trim_whitespace(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def contains_only(text: Column, allowed_chars: str) -> Column:
    """Check whether the text contains only ``allowed_chars``. Cheaper than a regex."""
    return F.ltrim(text, F.lit(allowed_chars)) == ""


def null_if_missing(text: Column) -> Column:
    """Replace values in ``MISSING_TOKENS`` with null, leaving other text unchanged."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def normalize_text(text: Column) -> Column:
    """Trim and lowercase text for name comparison."""
    return F.lower(trim_whitespace(text))


def clean_text(text: Column) -> Column:
    """Convert missing-value tokens to null, then trim and lowercase. Internal whitespace is preserved."""
    return normalize_text(null_if_missing(text))


def remove_prefix(text: Column, prefix: str) -> Column:
    """Remove one leading occurrence of ``prefix``, if present."""
    return F.when(
        text.startswith(prefix), F.substr(text, F.lit(len(prefix) + 1))
    ).otherwise(text)
