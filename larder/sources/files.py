"""Shared file I/O helpers: directory listing, safe overwrites, and line numbering in file order.

Listings stay in the JVM or are transferred to Python in bulk, avoiding a Py4J call per file.
"""

import datetime as dt
import os
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.plans.running import running_totals
from larder.plans.skew import broadcast_if_small
from larder.session import materialize


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List a directory's entry names on any Spark-supported file system. Return ``[]`` if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    entries = (
        _extract_paths(spark, fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )
    return [entry.rpartition("/")[2] for entry in entries]


def find_folders_containing(spark: SparkSession, path: str, name: str) -> set[str]:
    """Return the names of the subdirectories of ``path`` that contain an entry called ``name``."""
    fs, pattern = _get_filesystem_and_path(spark, f"{escape_glob(path)}/*/{name}")
    return {
        entry.split("/")[-2] for entry in _extract_paths(spark, fs.globStatus(pattern))
    }


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def sees_accented_names(spark: SparkSession) -> bool:
    """Check whether the JVM was started in a UTF-8 locale, which it needs to list local files with non-ASCII names."""
    return spark._jvm.java.lang.System.getProperty("sun.jnu.encoding") == "UTF-8"


def validate_no_hidden_files(spark: SparkSession, directory: str) -> None:
    """Raise ``OSError`` if Spark would silently skip non-ASCII file names when listing a local directory."""
    if sees_accented_names(spark):
        return
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    names = (
        os.listdir(hadoop_path.toUri().getPath()) if fs.getScheme() == "file" else []
    )
    if non_ascii_names := [name for name in names if not name.isascii()]:
        raise OSError(
            f"Java cannot see {non_ascii_names[0]!a} in {directory}: start Spark with LC_ALL=C.UTF-8"
        )


def list_input_files(scan: DataFrame) -> DataFrame:
    """Return the ``file_name`` of each input file of a scan, reusing Spark's existing file index.

    Empty files are included, even though the scan produces no rows for them.
    """
    spark = scan.sparkSession
    uris = _to_scala_seq(spark, scan._jdf.inputFiles())
    listing = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(listing.toDF(), spark).select(
        extract_file_name(F.col("value")).alias("file_name")
    )


def extract_file_name(uri: Column) -> Column:
    """Extract the percent-decoded file name from a URI."""
    return F.url_decode(
        F.replace(F.substring_index(uri, "/", -1), F.lit("+"), F.lit("%2B"))
    )


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


@contextmanager
def replacing(
    spark: SparkSession, path: str, partition_by: Sequence[str] = ()
) -> Iterator[str]:
    """Yield a staging directory that replaces the output at ``path`` once the write succeeds.

    Nothing is deleted. The previous output moves to a timestamped backup in the sibling ``_<name>.earlier`` directory,
    or stays in place if the write fails. Raises ``FileExistsError`` if ``path`` contains anything but Spark output.
    """
    output_prefixes = (
        "part-",
        "_SUCCESS",
        "_temporary",
        *(f"{column}=" for column in partition_by),
    )
    if unexpected := [
        name
        for name in list_names(spark, path)
        if not name.removeprefix(".").startswith(output_prefixes)
    ]:
        raise FileExistsError(
            f"{path} holds {unexpected[0]}, which is not part of an earlier output"
        )
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    parent, _, name = fs.makeQualified(hadoop_path).toString().rpartition("/")
    write_id = (
        f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S.%fZ}-{uuid.uuid4().hex[:8]}"
    )
    staging_dir = f"{parent}/_{name}.unfinished-{write_id}"
    backup_dir = f"{parent}/_{name}.earlier"
    yield staging_dir
    if fs.exists(hadoop_path):
        make_folder(spark, backup_dir)
        _rename(spark, path, f"{backup_dir}/{write_id}")
    _rename(spark, staging_dir, path)
    spark.catalog.refreshByPath(path)


def replace_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet, backing up the previous output, and read the result back."""
    with replacing(df.sparkSession, path, partition_by) as staging_dir:
        df.write.partitionBy(*partition_by).parquet(staging_dir)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(escape_glob(path))
        .select(df.columns)
    )


def number_lines(scan: DataFrame, per_file: bool) -> DataFrame:
    """Return a text scan as ``file_name``, ``line_no`` and ``line_text``, numbered from 0 per file or across files.

    Large files are read in parallel splits, so lines are numbered within each split and offset by the line count of
    the preceding splits, with files ordered by name. The lines are materialized first because the generated IDs
    are not stable across evaluations. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    split_keys = ["uri", "split_start"]
    position_cols = (
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    lines = materialize(
        scan.select(*position_cols, F.make_valid_utf8("value")).toDF(
            *split_keys, "scan_id", "line_text"
        )
    )
    split_stats = lines.groupBy(split_keys).agg(
        F.max("scan_id").alias("last_id"), F.count("*").alias("lines")
    )
    file_splits = split_stats.withColumn("file_name", extract_file_name(F.col("uri")))
    if per_file:
        split_ends = file_splits.withColumn(
            "end", F.sum("lines").over(Window.partitionBy("uri").orderBy("split_start"))
        )
    else:
        split_ends = running_totals(
            file_splits, ["file_name", "split_start"], {"end": F.col("lines")}
        )
    offsets = broadcast_if_small(
        split_ends.select(
            *split_keys, "file_name", F.expr("end - 1 - last_id").alias("id_offset")
        )
    )
    return lines.join(offsets, split_keys).selectExpr(
        "file_name", "scan_id + id_offset AS line_no", "line_text"
    )


def _rename(spark: SparkSession, path: str, new_path: str) -> None:
    (fs, src), (_, dst) = _get_filesystem_and_path(
        spark, path
    ), _get_filesystem_and_path(spark, new_path)
    if fs.exists(dst) or not fs.rename(src, dst):
        raise OSError(f"{path} could not be renamed to {new_path}")


def _extract_paths(spark: SparkSession, statuses: JavaObject | None) -> list[str]:
    if statuses is None:
        return []
    paths = _to_scala_seq(
        spark, spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    )
    return list(filter(None, paths.mkString("\0").split("\0")))


def _to_scala_seq(spark: SparkSession, array: JavaObject) -> JavaObject:
    return spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(array)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
