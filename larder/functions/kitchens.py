"""Heuristics that infer a row's kitchen from naming conventions. Used only by the models."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_base_ingredient(ingredient: Column) -> Column:
    """Strip the kitchen suffix, if any, from a name such as ``eggs - harbour``."""
    return F.regexp_replace(ingredient, r"(?s) - (?!.* - ).*", "")


def extract_kitchen(ingredient: Column) -> Column:
    """Return the kitchen suffix of a name such as ``eggs - harbour``, or an empty string if there is none."""
    return F.when(
        ingredient.contains(" - "), F.substring_index(ingredient, " - ", -1)
    ).otherwise("")


def extract_kitchen_from_file_name(file_name: Column) -> Column:
    """Return the lowercased token after the first underscore in an export's file name, or an empty string."""
    return F.coalesce(F.lower(F.regexp_extract(file_name, r"_([^_.]*)", 1)), F.lit(""))
