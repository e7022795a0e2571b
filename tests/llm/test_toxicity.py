"""Tests for learning sentence-level toxicity from document-level labels."""

import random

import pytest
from pyspark.sql import functions as F

from larder.llm import queries
from larder.llm.toxicity import ToxicityModel
from tests.llm.corpora import (
    collect_sorted,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)

# Nonsense words used as placeholders for insults.
INSULTS = ("grobnak", "Ösflurg", "zibble")


def generate_document(rng, is_toxic):
    sentences = [f"{generate_text(rng, 6, 60)}." for _ in range(rng.randrange(1, 12))]
    if is_toxic:
        sentences.insert(
            rng.randrange(len(sentences)),
            f"{generate_text(rng, 3, 60)} {rng.choice(INSULTS)}!",
        )
    return rng.choice(" \n").join(sentences)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    docs = create_documents_df(
        spark,
        [
            *((n, generate_document(rng, n % 4 == 0)) for n in range(100, 700)),
            *make_edge_case_rows(),
        ],
    )
    return docs.withColumn(
        "toxic", F.when(F.col("doc_id") != 9, F.col("doc_id") % 4 == 0)
    )


@pytest.fixture(scope="module")
def model(labelled):
    return ToxicityModel.fit(labelled, labelled)


def test_locates_toxic_sentence_even_at_end_of_long_document(spark, model):
    rng = random.Random(2)
    long_text = " ".join(generate_document(rng, False) for _ in range(100))
    rows = [
        (1, "Fine é. You ÖSFLURG, you! Fine 3.5 again"),
        (2, long_text),
        (3, f"{long_text}\nzibble"),
    ]
    short, clean, toxic = sorted(
        model.score(create_documents_df(spark, rows)).collect()
    )
    assert [(span.start, span.end, span.text) for span in short.offending] == [
        (9, 27, "You ÖSFLURG, you!")
    ]
    assert short.n_sentences == 3
    assert (clean.offending, [span.text for span in toxic.offending]) == (
        [],
        ["zibble"],
    )
    assert clean.score < 0.5 < toxic.score


def test_sentence_scores_combine_by_noisy_or(spark, model):
    rows = enumerate(("", "grobnak.", "Fine.", "grobnak. Fine."))
    leak, a, b, both = (
        1 - row[1]
        for row in collect_sorted(model.score(create_documents_df(spark, list(rows))))
    )
    assert both / leak == pytest.approx(a / leak * b / leak)


@pytest.mark.parametrize(
    "bound", [{"max_labels": 300}, {"max_occurrences": 300}], ids=str
)
def test_model_fit_on_capped_sample_classifies_unseen_documents(spark, labelled, bound):
    rng = random.Random(3)
    unseen_docs = create_documents_df(
        spark, [(n, generate_document(rng, n % 2)) for n in range(100)]
    )
    scores = ToxicityModel.fit(labelled, labelled, **bound).score(unseen_docs).collect()
    assert all((row.score >= 0.5) == row.doc_id % 2 for row in scores)


def test_edge_case_rows_with_non_null_id_are_scored_on_text_only(spark, model):
    scores = [
        row[:2]
        for row in collect_sorted(
            model.score(create_documents_df(spark, make_edge_case_rows()))
        )
    ]
    assert [doc_id for doc_id, _ in scores] == sorted(
        doc_id for doc_id, _ in make_edge_case_rows() if doc_id is not None
    )
    scores_by_id = dict(scores)
    assert (
        0
        < scores_by_id[1]
        == scores_by_id[2]
        == scores_by_id[3]
        < scores_by_id[5]
        == scores_by_id[6]
        < 0.5
    )
    assert model.score(create_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "grobnak"), (2, "fine")]], ids=len
)
def test_model_fit_without_positive_labels_predicts_non_toxic(spark, rows):
    model = ToxicityModel.fit(
        create_documents_df(spark, rows),
        create_documents_df(spark, rows).withColumn("toxic", F.lit(0)),
    )
    assert model.score(create_documents_df(spark, [(1, "grobnak")])).first().score < 0.1


def test_query_is_accurate_on_holdout_without_label_leakage(spark, medium_tables):
    scored = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, medium_tables).collect()
    }
    labels = read_table_rows(medium_tables, "labels", "doc_id", "toxic")
    outcomes = [
        (toxic, scored[doc_id].predicted)
        for doc_id, toxic in labels
        if scored[doc_id].held_out
    ]
    assert outcomes.count((1, 1)) >= outcomes.count((1, 0)) + outcomes.count((0, 1))

    docs, labels = (
        queries.read_table(spark, medium_tables, name)
        for name in ("documents", "labels")
    )
    corrupted_labels = labels.withColumn(
        "toxic",
        F.when(queries.is_held_out(F.col("doc_id")), 1).otherwise(F.col("toxic")),
    )
    rescored = queries.train_toxicity(docs, corrupted_labels).score(docs).collect()
    assert all(row.score == scored[row.doc_id].score for row in rescored)
