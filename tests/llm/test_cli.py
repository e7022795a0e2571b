"""End-to-end tests for every corpus CLI command."""

import os

import pytest
from pyspark.errors import AnalysisException

from larder.llm import cli
from larder.llm.queries import VOCABULARY_FILE
from larder.llm.warc import Message, format_record, read_warc
from tests.llm.corpora import read_table_rows


@pytest.mark.parametrize(
    ("command", "some_row_has"),
    [
        ("dedup-bytes --length 80", "size(removed) > 0 AND length(kept) < n_bytes"),
        ("dedup-passages --window 20", "size(removed) > 0"),
        ("dedup-lines", "length(text) < n_chars"),
        ("near-copies --percent 90", "component_id < doc_id"),
        ("fingerprint --hashes 7", "size(sketch) = 7"),
        (
            "decontaminate --benchmark {tables}/benchmark.parquet",
            "length(text) < n_chars",
        ),
        ("score-toxicity --labels {tables}/labels.parquet", "score BETWEEN 0 AND 1"),
        ("encode --vocabulary {vocabulary}", "size(ids) > 0"),
    ],
)
def test_command_writes_one_row_per_document(
    spark, small_tables, tmp_path, command, some_row_has
):
    vocabulary_path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    output_path = str(tmp_path / "out")
    args = [
        arg.format(tables=small_tables, vocabulary=vocabulary_path)
        for arg in command.split()
    ]
    cli.main([*args, f"{small_tables}/documents.parquet", output_path])
    output_df = spark.read.parquet(output_path)
    assert sorted(output_df.select("doc_id").collect()) == sorted(
        read_table_rows(small_tables, "documents", "doc_id")
    )
    assert not output_df.filter(some_row_has).isEmpty()


def test_format_chats_writes_one_example_per_reply_and_fails_if_output_exists(
    spark, small_tables, tmp_path
):
    command = [
        "format-chats",
        f"{small_tables}/conversations.parquet",
        str(tmp_path / "out"),
    ]
    cli.main(command)
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(command)
    n_replies = read_table_rows(small_tables, "conversations", "role").count(
        ("assistant",)
    )
    assert spark.read.parquet(command[-1]).count() == n_replies


def test_derive_warc_writes_metadata_and_conversion_records(spark, tmp_path):
    # Synthetic response record.
    fields = [("WARC-Type", "response"), ("WARC-Record-ID", "<urn:test:1>")]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>Hello</p>"
    (tmp_path / "crawl.warc").write_bytes(format_record(fields, block))
    cli.main(["derive-warc", str(tmp_path / "crawl.warc"), str(tmp_path / "out")])
    headers = [
        Message.parse(bytes(row.record)).by_name()
        for row in read_warc(spark, str(tmp_path / "out")).collect()
    ]
    assert [(header["warc-type"], header["warc-refers-to"]) for header in headers] == [
        ("metadata", "<urn:test:1>"),
        ("conversion", "<urn:test:1>"),
    ]
