"""Line-level deduplication: align each document with earlier ones and remove the blocks of lines they share.

Only line digests are shuffled to find and align pairs; the full text is shuffled once, to delete lines. The shorter
document of a pair (``guest``, the probe side) is sent to the longer one (``host``, the build side). The cost of a pair
thus depends on the shorter document, and a long, widely quoted document is not copied or re-read for every pair.

Frequent lines occur in too many documents for all-pairs alignment. Those alignments could only add runs of frequent
and blank lines, so such runs are matched by digest across all documents, at a cost linear in their line count.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.patience import IndexedSequence, common_blocks
from larder.llm.tasks import documents, skew_aware_join, stored
from larder.plans.projection import union_all
from larder.plans.skew import join_lookup, spread

# Each build-side replica handles this many probe lines per line of its own. Larger loads are split across tasks.
GUEST_LINES_PER_HOST_LINE = 8

_ROW_KEY = ["doc_id", "version"]
_BLOCKS_SCHEMA = "doc_id long, version long, first_line int, n_lines int, source_id long, source_line int"
_RUNS_SCHEMA = "doc_id long, version long, first_line int, n_lines int, run binary"
# A run's digest is a polynomial rolling hash of its line digests, so a long run costs no more than a short one.
_PRIME = 2**127 - 1
_BASE = 0x1E3779B97F4A7C15F39CC0605CEDC835


def find_common_blocks(
    docs: DataFrame,
    max_rare_doc_freq: int = 4,
    min_block_chars: int = 20,
    min_frequent_chars: int = 1,
) -> DataFrame:
    """Find the blocks of lines that each document shares with an earlier one (smaller id), using patience diff.

    A non-blank line is *rare* if it occurs in at most ``max_rare_doc_freq`` documents; these are aligned pairwise.
    Documents containing a more frequent line are each aligned with the first document containing it, so a large
    cluster of duplicates costs one alignment per duplicate. In addition, a run of frequent and blank lines is a block
    if it occurs in any earlier document, at any position and any number of times. The result therefore covers
    everything all-pairs alignment would find, plus frequent lines it would skip as moved or ambiguous. Blocks with
    fewer than ``min_block_chars`` non-whitespace characters are ignored as coincidental, but runs of frequent lines
    are boilerplate and only need ``min_frequent_chars``. Increase that to keep lines such as braces in source code.
    Blocks can overlap.

    Returns ``doc_id``, ``version`` (a hash of the text), ``first_line`` (zero-based), ``n_lines``, ``source_id`` and
    ``source_line``. Lines are split on line feeds and compared verbatim. Rows that share an id are aligned
    independently and never with each other; rows with a null id are ignored.
    """
    lines = _lines(F.col("text"))
    line_digests = documents(docs).select(
        "doc_id",
        _content_hash(F.col("text")).alias("version"),
        F.transform(lines, lambda line: F.unhex(F.md5(line))).alias("lines"),
        F.transform(lines, lambda line: _line_weight(line, min_block_chars)).alias(
            "weights"
        ),
    )
    line_digests = stored(line_digests.dropDuplicates(_ROW_KEY), "line-digests")
    line_digests = line_digests.select(
        F.struct(*_ROW_KEY, F.size("lines").alias("size")).alias("holder"),
        "lines",
        "weights",
    )
    shared_lines = _find_shared_lines(line_digests)
    pairs = stored(
        _find_candidate_pairs(shared_lines, max_rare_doc_freq), "overlapping-pairs"
    )
    aligned_blocks = _partition_for_alignment(pairs, line_digests).mapInPandas(
        partial(_align_pairs, min_block_chars), _BLOCKS_SCHEMA
    )
    frequent_lines = shared_lines.where(F.col("holders") > max_rare_doc_freq)
    return _add_uncontained_runs(
        aligned_blocks,
        _find_repeated_runs(frequent_lines, line_digests, min_frequent_chars),
    )


def delete_blocks(docs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Remove the lines covered by ``blocks`` from each document's text.

    Returns one row per input row: ``doc_id``, ``n_lines``, ``n_removed``, ``source_ids`` and ``document``.
    ``document`` holds all input columns, with the updated text, in a struct to avoid name collisions. Null or empty
    text counts as one empty line and is left unchanged.
    """
    line_numbers = F.sequence("first_line", F.col("first_line") + F.col("n_lines") - 1)
    deletions = blocks.groupBy(_ROW_KEY).agg(
        F.array_distinct(F.flatten(F.collect_set(line_numbers))).alias("removed"),
        F.array_sort(F.collect_set("source_id")).alias("source_ids"),
    )
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"), _content_hash(F.col("text")), F.struct("*")
    ).toDF(*_ROW_KEY, "document")
    joined = keyed_docs.join(deletions, _ROW_KEY, "left").withColumn(
        "lines", _lines(F.col("document.text"))
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    deduplicated_text = F.array_join(
        F.transform(retained_indices, lambda index: F.col("lines")[index]), "\n"
    )
    return joined.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.array_size("removed"), F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("source_ids", F.array()).alias("source_ids"),
        F.col("document")
        .withField("text", F.coalesce(deduplicated_text, "document.text"))
        .alias("document"),
    )


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _content_hash(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _line_weight(line: Column, max_weight: int) -> Column:
    """Count a line's non-whitespace characters, stopping early at ``max_weight``, which suffices for a block."""
    max_weight = max(max_weight, 1)
    is_capped = line.rlike(rf"^(?:\s*+\S){{{max_weight}}}")
    return F.when(is_capped, max_weight).otherwise(
        F.length(F.regexp_replace(line, r"\s+", ""))
    )


def _find_shared_lines(line_digests: DataFrame) -> DataFrame:
    """Return one row per document (``holder``) and non-blank ``line`` that occurs in multiple documents.

    ``holders`` is the line's document frequency and ``source`` is the first document containing it.
    """
    non_blank_lines = F.filter("lines", lambda _, index: F.col("weights")[index] > 0)
    # Spark deduplicates strings by hashing, but binary values by quadratic pairwise comparison.
    distinct_lines = F.array_distinct(non_blank_lines.cast("array<string>")).cast(
        "array<binary>"
    )
    postings = line_digests.select("holder", F.explode(distinct_lines).alias("line"))
    line_stats = postings.groupBy("line").agg(
        F.count("*").alias("holders"), F.min("holder").alias("source")
    )
    return stored(
        skew_aware_join(
            postings, line_stats.where("holders > 1"), "line", F.col("holders")
        ),
        "line-holders",
    )


def _find_candidate_pairs(shared_lines: DataFrame, max_rare_doc_freq: int) -> DataFrame:
    """Return the document pairs to align, with the longer as ``host`` and the shorter as ``guest``."""
    rare_lines = shared_lines.where(F.col("holders") <= max_rare_doc_freq)
    posting_lists = rare_lines.groupBy("line").agg(
        F.collect_list("holder").alias("all")
    )
    rare_pairs = posting_lists.withColumn("holder", F.explode("all")).select(
        "holder", F.explode("all")
    )
    pairs = (
        shared_lines.select("holder", "source")
        .union(rare_pairs)
        .where("source.doc_id < holder.doc_id")
    )
    return pairs.selectExpr(
        "if(holder.size > source.size, holder, source) AS host",
        "if(holder.size > source.size, source, holder) AS guest",
    ).distinct()


def _partition_for_alignment(pairs: DataFrame, line_digests: DataFrame) -> DataFrame:
    """Partition and sort so each build-side replica precedes its probe rows. Only build rows have ``weights``."""
    num_replicas = F.ceil(
        F.sum("guest.size") / F.col("host.size") / GUEST_LINES_PER_HOST_LINE
    )
    build_stats = pairs.groupBy("host").agg(
        F.count("*").alias("guests"), num_replicas.alias("copies")
    )
    build_rows = build_stats.join(
        line_digests, F.col("host") == F.col("holder")
    ).select(
        "host",
        F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"),
        *line_digests.columns,
    )
    salted_pairs = skew_aware_join(pairs, build_stats, "host", F.col("guests")).select(
        "host",
        F.pmod(F.xxhash64("guest"), "copies").alias("copy"),
        F.col("guest").alias("holder"),
    )
    probe_rows = join_lookup(
        stored(salted_pairs, "guests"),
        line_digests.drop("weights"),
        ["holder"],
        ["host"],
    )
    partitioned = spread(union_all(build_rows, probe_rows), "host", "copy")
    return partitioned.sortWithinPartitions("host", "copy", F.isnull("weights")).select(
        "holder.*", "lines", "weights"
    )


def _align_pairs(
    min_block_chars: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        blocks = []
        for row in batch.itertuples():
            doc = row._replace(lines=IndexedSequence(row.lines))
            if doc.weights is not None:
                build_doc = doc
                continue
            source, target = (
                (build_doc, doc) if build_doc.doc_id < doc.doc_id else (doc, build_doc)
            )
            for source_start, target_start, length in common_blocks(
                source.lines, target.lines
            ):
                build_start = target_start if target is build_doc else source_start
                if (
                    build_doc.weights[build_start : build_start + length].sum()
                    >= min_block_chars
                ):
                    blocks.append(
                        (
                            target.doc_id,
                            target.version,
                            target_start,
                            length,
                            source.doc_id,
                            source_start,
                        )
                    )
        if blocks:
            yield pd.DataFrame(blocks)


def _find_repeated_runs(
    frequent_lines: DataFrame, line_digests: DataFrame, min_chars: int
) -> DataFrame:
    """Return blocks covering runs of frequent and blank lines that reach ``min_chars`` and occur in an earlier doc."""
    docs = line_digests.join(
        frequent_lines.groupBy("holder").agg(F.collect_list("line").alias("frequent")),
        "holder",
    )
    docs = docs.select("holder.*", "lines", "weights", "frequent")
    runs = stored(
        docs.mapInPandas(partial(_list_runs, max(min_chars, 1)), _RUNS_SCHEMA),
        "line-runs",
    )
    location = F.struct(
        F.col("doc_id").alias("source_id"), F.col("first_line").alias("source_line")
    )
    run_stats = runs.groupBy("run").agg(
        F.count("*").alias("copies"), F.min(location).alias("source")
    )
    repeated_runs = skew_aware_join(
        runs, run_stats.where("copies > 1"), "run", F.col("copies")
    )
    return repeated_runs.select(*_ROW_KEY, "first_line", "n_lines", "source.*").where(
        "source_id < doc_id"
    )


def _add_uncontained_runs(aligned_blocks: DataFrame, runs: DataFrame) -> DataFrame:
    """Union the aligned blocks with the runs that are not contained in another block."""
    end = F.col("first_line") + F.col("n_lines")
    is_run = F.col("is_run")
    blocks = union_all(
        aligned_blocks.withColumn("is_run", F.lit(False)),
        runs.withColumn("is_run", F.lit(True)),
    )
    window = Window.partitionBy(_ROW_KEY).orderBy(
        "first_line", is_run, F.desc("n_lines")
    )
    max_prev_end = F.coalesce(
        F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    return (
        blocks.withColumn("reached", max_prev_end)
        .where(~is_run | (end > F.col("reached")))
        .drop("is_run", "reached")
    )


def _list_runs(
    min_chars: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        runs = []
        for row in batch.itertuples():
            frequent_lines, weights, end = set(row.frequent), row.weights.tolist(), 0
            for is_blank_or_frequent, group in groupby(
                not weight or line in frequent_lines
                for line, weight in zip(row.lines, weights)
            ):
                start, end = end, end + len(list(group))
                if is_blank_or_frequent:
                    for offset, length, digest in _shortest_runs(
                        row.lines[start:end], weights[start:end], min_chars
                    ):
                        runs.append(
                            (row.doc_id, row.version, start + offset, length, digest)
                        )
        if runs:
            yield pd.DataFrame(runs)


def _shortest_runs(
    lines: Sequence[bytes], weights: list[int], min_chars: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield (start, length, digest) for the shortest runs reaching ``min_chars`` that start or end at each line.

    Any longer run is a union of these runs, so no others need to be compared.
    """
    char_offsets = list(accumulate(weights, initial=0))
    spans = {
        (i, bisect_left(char_offsets, offset + min_chars))
        for i, offset in enumerate(char_offsets)
    }
    spans |= {
        (bisect_right(char_offsets, offset - min_chars) - 1, i)
        for i, offset in enumerate(char_offsets)
    }
    prefix_hashes = [0]
    for line in lines:
        prefix_hashes.append(
            (prefix_hashes[-1] * _BASE + int.from_bytes(line, "big")) % _PRIME
        )
    for start, end in spans:
        if start >= 0 and end <= len(lines):
            digest = (
                prefix_hashes[end]
                - prefix_hashes[start] * pow(_BASE, end - start, _PRIME)
            ) % _PRIME
            yield start, end - start, digest.to_bytes(16, "big")
