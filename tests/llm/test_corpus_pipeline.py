"""Per-stage and end-to-end tests for the corpus pipeline. Texts and toxic terms are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from larder.llm.queries import load_default_vocabulary
from larder.llm.tasks import stored
from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_text


def write_tables(spark, data_dir, rows, labels, items):
    create_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    ).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    texts = {
        n: generate_text(rng, 80) + (" grobnak" if n < 120 else "")
        for n in range(100, 200)
    }
    question = generate_text(rng, 15)
    unique_line = generate_text(rng, 30)
    texts |= {
        200: texts[150],
        201: f"{unique_line}\n{texts[151]}",
        202: f"{texts[152]} more",
        203: f"See {question}",
    }
    labels = [(n, int(n < 120)) for n in range(102, 190)] + [(None, 1), (1, None)]
    data_dir = write_tables(
        spark,
        tmp_path,
        [*texts.items(), *make_edge_case_rows()],
        labels,
        [(1, question), (None, None)],
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes = docs_df.dtypes
    remaining = {row.doc_id: row for row in docs_df.collect()}
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == input_dtypes
        previous = remaining
        remaining = {row.doc_id: row for row in docs_df.collect()}
        dropped_by_stage[name] = previous.keys() - remaining.keys()
    assert dropped_by_stage == {
        "toxicity": {None, *range(100, 120)},
        "line_dedup": {6, 200},
        "jaccard_join": {202},
        "decontamination": {203},
    }
    assert (remaining[201].text, remaining[201].n_chars, remaining[1].text) == (
        unique_line,
        len(unique_line),
        None,
    )

    encoded_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    tokenizer = load_default_vocabulary().tokenizer
    expected = [(row.doc_id, row.text or "") for row in docs_df.collect()]
    assert sorted(
        (row.doc_id, tokenizer.decode(row.ids)) for row in encoded_rows
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([(1, "a"), (2, "A")], [(1, 1)])]
)
def test_pipeline_runs_with_empty_labels_and_benchmark(spark, tmp_path, rows, expected):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows, [], []))
    assert result_df.select("doc_id", "n_tokens").collect() == expected
