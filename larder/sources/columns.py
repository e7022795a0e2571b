"""Column name normalization and validation for inputs with manually entered headers."""

import re
from collections.abc import Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.text import BYTE_ORDER_MARK, WHITE_SPACE, trim_whitespace
from larder.plans.projection import column_named

_WHITESPACE_PATTERN = f"[{WHITE_SPACE}]+"


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, source: str, missing: Sequence[str]):
        super().__init__(f"{source} lacks the required columns: {', '.join(missing)}")
        self.source = source
        self.missing = list(missing)


def normalize_name(name: str) -> str:
    """Normalize a header to a column name, e.g. ``" Qty. Sold "`` becomes ``qty_sold``."""
    cleaned = name.strip(WHITE_SPACE).replace(BYTE_ORDER_MARK, "").lower()
    return re.sub(_WHITESPACE_PATTERN, "_", cleaned).replace(".", "")


def normalize_header_cell(cell: Column) -> Column:
    """Apply the ``normalize_name`` rules to headers stored as column values, e.g. in a table of file contents."""
    cleaned = F.lower(F.replace(trim_whitespace(cell), F.lit(BYTE_ORDER_MARK)))
    return F.replace(F.regexp_replace(cleaned, _WHITESPACE_PATTERN, "_"), F.lit("."))


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Normalize all column names. Empty names become ``unnamed``, and duplicates get suffixes starting at ``_2``."""
    names = []
    for name in (normalize_name(name) or "unnamed" for name in df.columns):
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        names.append(
            next(candidate for candidate in candidates if candidate not in names)
        )
    return df if names == df.columns else df.toDF(*names)


def require_columns(df: DataFrame, required: Sequence[str], source: str) -> None:
    """Raise ``MissingColumnsError`` if any required columns are missing, listing them along with the source."""
    if missing := [name for name in required if name not in df.columns]:
        raise MissingColumnsError(source, missing)


def project_columns(
    df: DataFrame,
    source: str,
    required: Sequence[str],
    optional: Sequence[str] = (),
    extras: bool = False,
) -> DataFrame:
    """Select the required and optional columns by normalized name, followed by all others if ``extras`` is set.

    Missing optional columns are added as null string columns.
    """
    df = normalize_column_names(df)
    require_columns(df, required, source)
    defaults = {
        name: F.lit(None).cast("string") for name in optional if name not in df.columns
    }
    names = dict.fromkeys([*required, *optional, *(df.columns if extras else [])])
    return df.withColumns(defaults).select(*map(column_named, names))
