"""The command line of the corpus operators: ``python -m larder.llm <command> <input> <output>``.

Each command saves an operator's full result into a new folder. Inputs and outputs are Parquet, except for archives.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from larder.llm import bpe
from larder.llm.chat import expand_prefix_targets
from larder.llm.decontamination import find_contamination, remove_spans
from larder.llm.fingerprints import BottomK
from larder.llm.jaccard_join import jaccard_join
from larder.llm.line_dedup import delete_blocks, find_common_blocks
from larder.llm.substring_dedup import remove_repeated_passages
from larder.llm.suffix_array_dedup import remove_repeated_bytes
from larder.llm.tasks import documents
from larder.llm.toxicity import ToxicityModel
from larder.llm.vocabulary import Vocabulary
from larder.llm.warc import read_warc, write_warc
from larder.llm.warc_derivatives import build_derivatives
from larder.session import build_session

Command = Callable[[SparkSession, argparse.Namespace], None]


def dedup_bytes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove the byte strings that an earlier document holds."""
    remove_repeated_bytes(spark.read.parquet(args.input), args.length).write.parquet(
        args.output
    )


def dedup_passages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove the passages that an earlier document holds."""
    remove_repeated_passages(spark.read.parquet(args.input), args.window).write.parquet(
        args.output
    )


def dedup_lines(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete the blocks of lines that an earlier document holds, and keep all other columns."""
    docs = spark.read.parquet(args.input)
    delete_blocks(docs, find_common_blocks(docs)).select("document.*").write.parquet(
        args.output
    )


def near_copies(spark: SparkSession, args: argparse.Namespace) -> None:
    """Give each document the first id of its group of near copies."""
    jaccard_join(
        spark.read.parquet(args.input), args.percent
    ).components().write.parquet(args.output)


def fingerprint(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sketch the shingles of each document."""
    sketch = BottomK(args.hashes).sketch(F.col("text"))
    documents(spark.read.parquet(args.input)).select(
        "doc_id", sketch.alias("sketch")
    ).write.parquet(args.output)


def decontaminate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cut the passages of a benchmark out of the documents, and keep all other columns."""
    docs = spark.read.parquet(args.input)
    benchmark = spark.read.parquet(args.benchmark)
    remove_spans(docs, find_contamination(docs, benchmark)).write.parquet(args.output)


def score_toxicity(spark: SparkSession, args: argparse.Namespace) -> None:
    """Learn from the labelled documents, then score all and quote their offending sentences."""
    docs = spark.read.parquet(args.input)
    ToxicityModel.fit(docs, spark.read.parquet(args.labels)).score(docs).write.parquet(
        args.output
    )


def encode(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn each document into token ids."""
    bpe.encode(
        spark.read.parquet(args.input), Vocabulary.from_file(args.vocabulary)
    ).write.parquet(args.output)


def format_chats(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make one training example of each assistant reply in a table of turns."""
    expand_prefix_targets(spark.read.parquet(args.input)).write.parquet(args.output)


def derive_warc(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write metadata and plain-text records for the responses in WARC files."""
    write_warc(build_derivatives(read_warc(spark, args.input)), args.output)


def build_parser() -> argparse.ArgumentParser:
    """The parser. Each command's function is set as ``run``."""
    parser = argparse.ArgumentParser(
        prog="larder.llm", description="Prepare text corpora for training, on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Command) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        command.add_argument("input", help="file or folder to read")
        command.add_argument("output", help="folder to create")
        return command

    add(dedup_bytes).add_argument(
        "--length", type=int, default=50, help="bytes in the shortest repeat"
    )
    add(dedup_passages).add_argument(
        "--window", type=int, default=50, help="words in the shortest repeat"
    )
    add(dedup_lines)
    add(near_copies).add_argument(
        "--percent", type=int, default=80, help="least similarity of a link"
    )
    add(fingerprint).add_argument(
        "--hashes", type=int, default=BottomK.k, help="size of a sketch"
    )
    add(decontaminate).add_argument(
        "--benchmark", required=True, help="table of item_id and text"
    )
    add(score_toxicity).add_argument(
        "--labels", required=True, help="table of doc_id and toxic"
    )
    add(encode).add_argument(
        "--vocabulary", required=True, help="JSON file of a byte-level BPE tokenizer"
    )
    add(format_chats)
    add(derive_warc)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the active session, or in a new one."""
    args = build_parser().parse_args(argv)
    args.run(SparkSession.getActiveSession() or build_session(), args)
