"""Read and write WARC files (ISO 28500) as DataFrames with a single binary ``record`` column."""

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.tasks import get_shard_bytes

VERSION = "WARC/1.1"
RECORD_END = "\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"

_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")


@dataclass(frozen=True)
class Message:
    """A parsed WARC record or HTTP response: a start line, ordered header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Message":
        header, *body = _BLANK_LINE_PATTERN.split(data, maxsplit=1)
        first_line, *lines = _HEADER_FOLD_PATTERN.sub(
            " ", header.decode(errors="replace")
        ).split("\n")
        fields = (line.partition(":") for line in lines if ":" in line)
        return cls(
            first_line.strip(),
            [(name.strip(), value.strip()) for name, _, value in fields],
            b"".join(body),
        )

    def by_name(self) -> dict[str, str]:
        """Return the first value of each header field, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.fields)}


def format_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields whose value is None and adding ``Content-Length``."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields if value is not None
    )
    return (
        f"{VERSION}\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
    )


def digest(data: bytes) -> str:
    """Return a digest in the ``sha1:<base32>`` format used by crawlers."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def digest_matches(expected: str | None, data: bytes) -> bool | None:
    """Verify ``data`` against a labelled hex or base32 digest. Return None if the digest is missing or unsupported."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files of up to 2 GB, one file per task. Corrupt files raise an error."""
    shard_bytes = get_shard_bytes(spark)

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                records, buffered_bytes = [], 0
                for record in _iter_records(
                    _open_stream(content.as_buffer()), file_path.as_py()
                ):
                    records.append(record)
                    if (buffered_bytes := buffered_bytes + len(record)) >= shard_bytes:
                        yield pa.record_batch({"record": records})
                        records, buffered_bytes = [], 0
                yield pa.record_batch({"record": pa.array(records, pa.binary())})

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "content")
        .mapInArrow(split_files, "record binary")
    )


def write_warc(records: DataFrame, output_dir: str) -> None:
    """Write non-null records to a new directory, as one gzipped WARC file per partition."""
    terminated = F.concat("record", F.lit(RECORD_END.removesuffix("\n").encode())).cast(
        "string"
    )
    records.filter(F.col("record").isNotNull()).select(terminated).write.text(
        output_dir, compression="gzip", lineSep="\n"
    )


def _open_stream(content: pa.Buffer) -> BinaryIO:
    stream = io.BufferedReader(
        pa.BufferedInputStream(pa.BufferReader(content), io.DEFAULT_BUFFER_SIZE)
    )
    return (
        gzip.GzipFile(fileobj=stream)
        if content[:2].to_pybytes() == GZIP_MAGIC
        else stream
    )


def _iter_records(stream: BinaryIO, path: str) -> Iterator[bytes]:
    header = b""
    for line in stream:
        if line.strip():
            header += line
        elif header:
            length = Message.parse(header).by_name().get("content-length", "")
            if not (header.startswith(b"WARC/") and length.isdecimal()):
                raise ValueError(f"{path} has a record without a version or a length")
            if len(block := stream.read(int(length))) < int(length):
                break
            yield header + line + block
            header = b""
    if header:
        raise ValueError(f"{path} ends inside a record")
