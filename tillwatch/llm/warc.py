"""Write web pages to WARC archives with payload deduplication, and read them back."""

from __future__ import annotations

from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch.functions.sql import with_columns, alias_columns
from tillwatch.llm.batches import CHUNK_BYTES, Batches, chunks
from tillwatch.llm.shared_files import (
    SharedFolder,
    make_attempt_name,
    create_shared_folder,
    read_manifest,
    get_shared_folder,
    write_manifest,
)
from tillwatch.llm.warc_records import decode_record, encode_record, iter_gzip_members
from tillwatch.sources.scratch import materialize

RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "filename": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages_df: DataFrame,
    path: str,
    captured_at: str = "NULL",
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
) -> None:
    """Write one WARC record for each row of ``page_id``, ``url`` and ``html``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest ID gets a response record and the others get revisit records. ``captured_at`` is a SQL
    expression for the capture time; nulls default to the Unix epoch. Archives roll over once they
    reach ``archive_bytes``, and a record is never split across archives, regardless of its size.

    Null HTML is written as an empty payload. A null or empty URL defaults to ``about:blank``, and
    whitespace and control characters in URLs are percent-encoded. Null page IDs sort last.
    Duplicate rows each get their own record, all of the same type. Other columns are ignored, and
    empty input produces a manifest with no archives.
    """
    output_folder = create_shared_folder(pages_df.sparkSession, path)
    epoch_seconds_expr = f"coalesce(unix_seconds(CAST({captured_at} AS timestamp)), 0)"
    utc_timestamp_expr = f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + {epoch_seconds_expr} * INTERVAL 1 SECOND"
    date_expr = f"replace(CAST({utc_timestamp_expr} AS string), ' ', 'T') || 'Z'"
    captures_df = pages_df.selectExpr(
        f"struct(CAST(page_id AS long) AS page_id, url, {date_expr} AS date) AS capture",
        "CAST(coalesce(html, '') AS binary) AS text",
    )
    # Deduplicate on SHA-256: the SHA-1 digest in the records is vulnerable to collision attacks.
    captures_df = with_columns(captures_df, content="unhex(sha2(text, 256))")
    originals_df = (
        captures_df.where(f"length(text) >= {min_revisit_bytes}")
        .groupBy("content")
        .agg(
            *alias_columns(
                n="count(*)",
                original="min(struct(isnull(capture.page_id), capture)).capture",
            )
        )
        .where("n > 1")
    )
    records_df = captures_df.join(
        materialize(originals_df), "content", "left"
    ).selectExpr(
        "capture",
        "text",
        "IF(original.page_id <=> capture.page_id, NULL, original) AS original",
    )
    archives_df = records_df.mapInArrow(
        lambda batches: _write(batches, output_folder, archive_bytes),
        "name string, n_records long, n_bytes long",
    )
    write_manifest(archives_df, path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``RECORD_SCHEMA`` row per WARC record, using one task per archive.

    ``payload_bytes`` and the Base32 ``payload_digest`` always describe the full payload. For
    revisit records, ``payload`` is null and ``refers_to`` is the ID of the page that stores it.
    ``filename``, ``offset`` and ``length`` locate the compressed record. A corrupt archive fails
    the job.
    """
    input_folder = get_shared_folder(spark, path)

    def read_partition(batches: Batches) -> Batches:
        for filename in chain.from_iterable(
            batch["name"].to_pylist() for batch in batches
        ):
            yield from _read_archive(input_folder, filename)

    return read_manifest(spark, path).mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def _write(batches: Batches, folder: SharedFolder, archive_bytes: int) -> Batches:
    rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks(batches))
    records = (
        encode_record(row["capture"], row["text"], row["original"]) for row in rows
    )
    for first_record in records:
        filename = f"{make_attempt_name(TaskContext.get().partitionId())}.warc.gz"
        n_records = 0
        n_bytes = 0
        with folder.create(filename) as archive:
            for record in chain([first_record], records):
                n_records, n_bytes = n_records + 1, n_bytes + archive.write(record)
                if n_bytes >= archive_bytes:
                    break
        yield pa.RecordBatch.from_pylist(
            [dict(name=filename, n_records=n_records, n_bytes=n_bytes)]
        )


def _read_archive(folder: SharedFolder, filename: str) -> Batches:
    buffered_rows, buffered_bytes = [], 0
    with folder.open(filename) as archive:
        for offset, length, record in iter_gzip_members(archive):
            buffered_rows.append(
                decode_record(record)
                | dict(filename=filename, offset=offset, length=length)
            )
            buffered_bytes += len(record)
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffered_rows, RECORD_SCHEMA)
                buffered_rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffered_rows, RECORD_SCHEMA)
