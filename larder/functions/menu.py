"""Keyword-based classification of product headings into menu categories."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.text import normalize_text, trim_whitespace, remove_prefix

Keywords = Mapping[str, Sequence[str]]

TOPPING_PREFIX = "$"
TOPPING = "Topping"
UNMATCHED_CATEGORY = "Other"
MISSING_HEADING_CATEGORY = "Unknown"

# Menu categories and their keywords, in priority order.
MENU_KEYWORDS: Keywords = {
    TOPPING: ("extra soup",),
    "Drink": (
        "coke",
        "water",
        "tea",
        "sake",
        "ramune",
        "lemonade",
        "san pellegrino",
        "ginger ale",
        "sprite",
        "sapporo",
        "otsukare",
        "shandy",
        "sparkling",
    ),
    "Dessert": ("cheesecake", "ice cream", "cheese cake"),
    "Side": (
        "gyoza",
        "edamame",
        "karaage",
        "takoyaki",
        "rice",
        "gohan",
        "fries",
        "don",
        "donburi",
        "side",
        "golden sesame meat",
        "shirataki",
    ),
    "Main": (
        "ramen",
        "miso",
        "shoyu",
        "plain",
        "spicy",
        "original",
        "beef",
        "chicken",
        "pork",
    ),
}


def build_category_conditions(
    heading: Column, keywords: Keywords = MENU_KEYWORDS, whole_words: bool = False
) -> dict[str, Column]:
    """Build an independent match condition for each category, in priority order.

    A leading ``$`` always matches Topping. With ``whole_words``, a keyword matches only if it is not
    adjacent to a letter (a-z).
    """
    normalized_heading = normalize_text(heading)
    template = "(?<![a-z])(?:{})(?![a-z])" if whole_words else "{}"
    conditions = {
        category: normalized_heading.rlike(
            template.format("|".join(re.escape(word.lower()) for word in words))
        )
        for category, words in keywords.items()
        if words
    }
    return {
        **conditions,
        TOPPING: normalized_heading.startswith(TOPPING_PREFIX)
        | conditions.get(TOPPING, F.lit(False)),
    }


def classify_product(heading: Column, keywords: Keywords = MENU_KEYWORDS) -> Column:
    """Return Topping if the heading starts with ``$``, otherwise the first category with a matching keyword.

    Keywords match as substrings, so "Steak Plate" is a Drink; ``keyword_conflicts`` lists such cases.
    """
    category = F.when(heading.isNull(), MISSING_HEADING_CATEGORY).when(
        trim_whitespace(heading).startswith(TOPPING_PREFIX), TOPPING
    )
    for name, condition in build_category_conditions(heading, keywords).items():
        category = category.when(condition, name)
    return category.otherwise(UNMATCHED_CATEGORY)


def clean_product_name(heading: Column) -> Column:
    """Remove one leading ``$`` from the heading, then trim whitespace. Case is preserved."""
    return trim_whitespace(remove_prefix(heading, TOPPING_PREFIX))
