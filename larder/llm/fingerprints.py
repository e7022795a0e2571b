"""Bottom-k sketches of a text's word shingles, implemented with built-in Spark functions only.

A sketch is the sorted array of the ``k`` smallest distinct shingle hashes, so results are exact for texts with fewer
than ``k`` shingles. Based on Broder, "On the Resemblance and Containment of Documents" (1997), and Beyer et al.,
"On Synopses for Distinct-Value Estimation Under Multiset Operations" (2007).
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomK:
    """Build, merge and compare bottom-k sketches. Sketches are only compatible if built with the same settings.

    The column methods return expressions, so they preserve all rows, including duplicates, and all other columns.
    """

    k: int = 128
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.k < 2 or self.shingle_words < 1:
            raise ValueError("k must be at least 2, and shingle_words at least 1")

    def sketch(self, text: Column) -> Column:
        """Build the sketch of a text of any length, after lowercasing it and splitting on ASCII whitespace.

        A text with fewer than ``shingle_words`` words is a single shingle. Null or blank text gives an empty sketch.
        """

        def sketch_words(words: Column) -> Column:
            starts = F.sequence(
                F.lit(1), F.greatest(F.size(words) - self.shingle_words + 1, F.lit(1))
            )
            hashes = F.transform(
                starts,
                lambda start: F.xxhash64(F.slice(words, start, self.shingle_words)),
            )
            return F.when(F.size(words) > 0, self._smallest(hashes)).otherwise(
                F.array()
            )

        return _evaluate_once(
            F.regexp_extract_all(
                F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\S+"), 0
            ),
            sketch_words,
        )

    def merge(self, *sketches: Column) -> Column:
        """Merge sketches into the sketch of the union of their shingle sets.

        Merging the chunks of a text gives the sketch of the full text if consecutive chunks overlap by
        ``shingle_words - 1`` words.
        """
        return self._smallest(F.concat(*sketches))

    def merge_groups(self, df: DataFrame, key_col: str, sketch_col: str) -> DataFrame:
        """Group by ``key_col``, including null keys, and merge each group's sketches in ``sketch_col``.

        Each task emits only its ``k`` smallest hashes per key, so heavily skewed keys are safe.
        """
        hashes = df.select(
            F.col(key_col).alias("key"), F.explode_outer(sketch_col).alias("hash")
        ).distinct()
        rank = F.row_number().over(
            Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
        )
        bottom_k = hashes.withColumn("rank", rank).filter(F.col("rank") <= self.k)
        return (
            bottom_k.groupBy("key")
            .agg(F.sort_array(F.collect_list("hash")))
            .toDF(key_col, sketch_col)
        )

    def distinct_count(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles."""
        normalized_kth_hash = F.get(sketch, self.k - 1) / 2.0**64 + 0.5
        return F.coalesce(
            F.try_divide(F.lit(self.k - 1), normalized_kth_hash), F.array_size(sketch)
        )

    def resemblance(self, a: Column, b: Column) -> Column:
        """Estimate the Jaccard similarity of two texts from their sketches. Returns 1 if both are empty."""
        return _size_ratio(
            F.array_intersect(a, b),
            self._known_to_both(F.array_union(a, b), a, b),
            F.lit(1.0),
        )

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of the query's shingles that occur in the reference. Returns 1 for an empty query.

        Returns null if the reference text is so much larger that no query hash falls within its sketch's range.
        """
        default = F.when(F.size(query) == 0, 1.0)
        return _size_ratio(
            F.array_intersect(query, reference),
            self._known_to_both(query, query, reference),
            default,
        )

    def _smallest(self, hashes: Column) -> Column:
        return F.slice(F.sort_array(F.array_distinct(hashes)), 1, self.k)

    def _known_to_both(self, hashes: Column, a: Column, b: Column) -> Column:
        """Filter hashes to the range covered by both sketches, where membership in each text is known."""
        threshold = F.least(F.get(a, self.k - 1), F.get(b, self.k - 1), F.lit(MAX_HASH))
        return _evaluate_once(
            threshold,
            lambda upper_bound: F.filter(hashes, lambda value: value <= upper_bound),
        )


def sketch_to_hex(sketch: Column) -> Column:
    """Serialize a sketch to a string with 16 hexadecimal digits per hash."""
    return F.array_join(
        F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def sketch_from_hex(fingerprint: Column) -> Column:
    """Deserialize a sketch produced by ``sketch_to_hex``."""
    hex_hashes = F.regexp_extract_all(fingerprint, F.lit(".{16}"), 0)
    return F.transform(hex_hashes, lambda value: F.conv(value, 16, -10).cast("long"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and apply ``func``. Spark otherwise re-evaluates it at each use in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _size_ratio(numerator: Column, denominator: Column, default: Column) -> Column:
    return F.coalesce(
        F.try_divide(F.array_size(numerator), F.array_size(denominator)), default
    )
