"""Detection and deduplication of overlapping exports, whose shared sales the sales job counts once per export.

Sales are matched across files on document number, product, timestamp and quantity.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import zero_if_null
from larder.operators.reports import CLEAN_SALES_COLUMNS
from larder.plans.components import with_components
from larder.plans.pairs import count_cooccurrences
from larder.plans.projection import with_columns_no_pushdown
from larder.plans.skew import join_lookup
from larder.session import materialize

# MinHash LSH: with 16 bands of 3 hashes, files with 70% Jaccard similarity share a band 99.9% of the time.
BANDS = 16
HASHES_PER_BAND = 3
SKETCH_LOG_ENTRIES = 9


def file_sales(sale_lines: DataFrame) -> DataFrame:
    """Return distinct (``file_name``, ``sale``) pairs, excluding lines with a null document number."""
    with_document = sale_lines.filter(F.isnotnull("document_number"))
    key_cols = ["document_number", "product_name", "date", "qty_sold"]
    deduped = with_document.select(
        F.col("source_file").alias("file_name"), *key_cols
    ).distinct()
    return deduped.select("file_name", F.struct(*key_cols).alias("sale"))


def find_overlapping_exports(sale_lines: DataFrame) -> DataFrame:
    """Return every pair of files that share sales, with the count and time range of the shared sales."""
    sales = materialize(file_sales(sale_lines))
    sale_files = sales.select(
        F.col("sale").alias("group"), F.col("file_name").alias("item"), "sale.date"
    )
    sale_counts = sales.groupBy("file_name").agg(F.count("*").alias("sales"))
    return _join_file_stats(
        count_cooccurrences(sale_files, span="date"), sale_counts
    ).select(
        "file_a",
        "file_b",
        "sales_a",
        "sales_b",
        F.col("shared").alias("shared_sales"),
        "first_shared",
        "last_shared",
    )


def find_similar_exports(sale_lines: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return near-duplicate file pairs with their estimated Jaccard similarity.

    Each file is reduced to a fixed-size summary: MinHash LSH generates candidate pairs, and theta
    sketches estimate their similarity. Identical files are always found.
    """
    hashed = file_sales(sale_lines).select(
        "file_name", F.xxhash64(F.to_json("sale")).alias("digest")
    )
    bands = [
        F.xxhash64(
            *(
                F.min(F.xxhash64("digest", F.lit(seed)))
                for seed in range(start, start + HASHES_PER_BAND)
            )
        )
        for start in range(0, BANDS * HASHES_PER_BAND, HASHES_PER_BAND)
    ]
    summaries = materialize(
        hashed.groupBy("file_name").agg(
            F.count("*").alias("sales"),
            F.theta_sketch_agg("digest", SKETCH_LOG_ENTRIES).alias("sketch"),
            F.array(*bands).alias("bands"),
        )
    )
    candidates = count_cooccurrences(
        summaries.select(
            F.explode("bands").alias("group"), F.col("file_name").alias("item")
        )
    )
    overlap_size = F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b"))
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", SKETCH_LOG_ENTRIES + 2)
    )
    similarity = F.when(F.expr("sketch_a = sketch_b"), 1.0).otherwise(
        F.least(overlap_size / union_size, F.lit(1.0))
    )
    pairs = _join_file_stats(candidates, summaries.drop("bands"))
    scored_pairs = with_columns_no_pushdown(pairs, {"estimated_similarity": similarity})
    return scored_pairs.filter(F.col("estimated_similarity") >= threshold).select(
        "file_a", "file_b", "estimated_similarity", "sales_a", "sales_b"
    )


def group_overlapping_exports(sale_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Group ``files`` into connected components by shared sales, and count each group's duplicate sales.

    Each file is linked to the first file, by name, containing each of its sales. This yields the same
    components as linking all pairs, and counts each distinct sale under a single owner file.
    """
    sales = materialize(file_sales(sale_lines))
    owners = sales.groupBy("sale").agg(F.min("file_name").alias("owner"))
    sales_with_owner = join_lookup(sales, owners, ["sale"], ["sale", "file_name"])
    links = materialize(
        sales_with_owner.groupBy("file_name", "owner").agg(F.count("*").alias("sales"))
    )

    is_owner = F.col("file_name") == F.col("owner")
    file_stats = links.groupBy("file_name").agg(
        F.sum(F.when(is_owner, F.col("sales"))).alias("own"),
        F.sum(F.when(~is_owner, F.col("sales"))).alias("surplus"),
    )
    edges = links.filter(~is_owner).select(
        F.col("file_name").alias("a"), F.col("owner").alias("b")
    )
    nodes = files.select("file_name").join(file_stats, "file_name", "left")
    labeled = materialize(with_components(nodes, "file_name", edges))
    groups = labeled.groupBy("component").agg(
        F.min("file_name").alias("group_file"),
        F.count("*").alias("group_size"),
        zero_if_null(F.sum("own")).alias("group_sales"),
        zero_if_null(F.sum("surplus")).alias("surplus_sales"),
    )
    return join_lookup(
        labeled.select("file_name", "component"), groups, ["component"], ["file_name"]
    ).drop("component")


def dedupe_sales_across_exports(clean_sales: DataFrame, files: DataFrame) -> DataFrame:
    """Deduplicate sales by keeping each document from its latest export, by arrival time and then file name.

    ``file_count`` is the number of exports containing the document. Sales without a document number are all kept.
    """
    sales = materialize(clean_sales)
    document = F.col("document_number")
    with_document = sales.filter(document.isNotNull())
    arrival_times = files.select(F.col("file_name").alias("source_file"), "arrived_at")
    latest_exports = (
        join_lookup(with_document, arrival_times, ["source_file"], CLEAN_SALES_COLUMNS)
        .select(document, "source_file", "arrived_at")
        .distinct()
        .groupBy(document)
        .agg(
            F.max(F.struct("arrived_at", "source_file")).alias("newest"),
            F.count("*").alias("file_count"),
        )
    )
    deduped = join_lookup(
        with_document, latest_exports, ["document_number"], CLEAN_SALES_COLUMNS
    ).filter(F.col("source_file") == F.col("newest.source_file"))
    without_document = sales.filter(document.isNull()).withColumn(
        "file_count", F.lit(1).cast("bigint")
    )
    return without_document.unionByName(deduped.drop("newest"))


def _join_file_stats(pairs: DataFrame, stats: DataFrame) -> DataFrame:
    """Rename each pair's items to ``file_a`` and ``file_b``, and join per-file stats with matching suffixes."""
    for side in "ab":
        join_key = f"file_{side}"
        side_stats = stats.toDF(
            *(
                join_key if name == "file_name" else f"{name}_{side}"
                for name in stats.columns
            )
        )
        # The extra exchange lets AQE split the skewed partition when one file overlaps with all the others.
        pairs = pairs.withColumnRenamed(f"item_{side}", join_key).join(
            side_stats.hint("rebalance"), join_key
        )
    return pairs
