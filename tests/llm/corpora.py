"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "a b block count data digest document group ids kept line lines n_removed part removed row score shard size spans "
    "version window"
).split()


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    return " ".join(
        f"{rng.choice(('w', 'W', 'é', '語'))}{rng.randrange(vocab_size)}"
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = generate_text(
            rng, rng.randrange(1, 3)
        ).split()
    return " ".join(words)


def generate_overlapping_rows(seed: int, n_rows: int = 120) -> Rows:
    """Generate unique texts, duplicates, near-duplicates, shared passages and periodic texts with random ids."""
    rng = random.Random(seed)
    passages = [generate_text(rng, size) for size in (6, 20, 49, 50, 51, 120)]
    texts = [generate_text(rng, 90)]
    while len(texts) < n_rows:
        source_text = rng.choice(texts)
        candidates = (
            generate_text(rng, rng.randrange(1, 150)),
            source_text,
            apply_random_edits(rng, source_text, rng.randrange(1, 4)),
            source_text[rng.randrange(len(source_text)) :]
            + "\n"
            + generate_text(rng, 5),
            rng.choice((" ", "\n", " \t\r\n")).join(
                (generate_text(rng, 8), rng.choice(passages), generate_text(rng, 8))
            ),
            rng.choice(("a", "ab ", "la la ")) * rng.randrange(1, 130),
        )
        texts.append(rng.choice(candidates))
    return list(zip(rng.sample(range(-(10**12), 10**12), n_rows), texts))


def make_edge_case_rows() -> Rows:
    """Return edge cases: nulls, blanks, control characters, very long text, duplicate rows and duplicate ids."""
    rng = random.Random(7)
    text = generate_text(rng, 70)
    long_text = generate_text(rng, 60_000)
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, None),
        (None, text),
        (5, text),
        (5, text),
        (6, text),
        (6, text),
        (7, generate_text(rng, 60)),
        (7, generate_text(rng, 3)),
        (8, long_text),
        (9, long_text[200_000:] + " " + text),
        (10, "\0" * 80 + " 😀   \x1c \x85"),
        (11, "\0" * 60),
        (2**63 - 1, text.upper()),
        (-(2**63), "one"),
    ]


def create_documents_df(spark: SparkSession, rows: Rows) -> DataFrame:
    """Create a documents DataFrame with extra columns to expose name collisions in the operators."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    docs_df = spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))
    return docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("x")))


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()))
