"""Read and write a corpus as flat files of token ids that a training loop can memory-map.

Each part consists of three headerless files of little-endian integers:

- ``<name>.ids``: the token ids of its documents, as uint16 if they fit and uint32 otherwise;
- ``<name>.offsets``: each document's start offset, then the last one's end offset, as uint64;
- ``<name>.docs``: each document's ``doc_id``, as int64.

The Parquet table ``manifest`` lists the parts in order. A part's ``base`` is the token count of all
preceding parts, so tasks can write in parallel and still produce one global sequence.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tillwatch.llm.batches import CHUNK_BYTES, Batches, chunks
from tillwatch.llm.encoding import CachingEncoder, Vocabulary
from tillwatch.llm.ragged import sizes_to_offsets, iter_chunk_slices
from tillwatch.llm.shared_files import (
    SharedFolder,
    make_attempt_name,
    create_shared_folder,
    read_manifest,
    get_shared_folder,
    write_manifest,
)

NULL_DOC_ID = -(1 << 63)


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    order_by: Sequence[str] = ("doc_id",),
) -> None:
    """Tokenize each full text and write the ids, with documents sorted by the ``order_by`` columns.

    A null or empty text encodes to just the end id. Nulls sort first, ties are broken by a hash of
    id and text, and duplicate rows are all written. A null ``doc_id`` is stored as ``NULL_DOC_ID``.
    Other columns are ignored, and empty input gives an empty manifest.
    """
    spark = docs.sparkSession
    output_folder = create_shared_folder(spark, folder)
    broadcast_state = spark.sparkContext.broadcast({"vocabulary": tuple(vocabulary)})
    sort_exprs = [*map(col, order_by), xxhash64("doc_id", "text")]
    sort_keys = [f"key_{i}" for i in range(len(sort_exprs))]
    parts = (
        docs.select(col("doc_id").cast("long"), "text", *sort_exprs)
        .toDF("doc_id", "text", *sort_keys)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
        .mapInArrow(
            lambda batches: _write_part(batches, output_folder, broadcast_state.value),
            "part long, name string, dtype string, n_docs long, n_tokens long",
        )
        .toArrow()
        .sort_by("part")
    )
    base_offsets = pa.array(sizes_to_offsets(parts["n_tokens"].to_numpy())[:-1])
    write_manifest(
        spark.createDataFrame(parts.append_column("base", base_offsets)), folder
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 values, regardless of the width on disk.
    """
    input_folder = get_shared_folder(spark, folder)

    def read_parts(batches: Batches) -> Batches:
        for part in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_part(
                input_folder, part["name"], part["dtype"], part["base"]
            )

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return read_manifest(spark, folder).mapInArrow(read_parts, schema)


def _write_part(batches: Batches, folder: SharedFolder, worker_state: dict) -> Batches:
    """Write the token files for one partition and yield its manifest entry.

    ``worker_state`` is a broadcast value that persists across a worker's tasks, so the encoder is
    cached there.
    """
    chunk_iter = chunks(batches)
    if (first_chunk := next(chunk_iter, None)) is None:
        return
    # Disable tokenizer parallelism by default: Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    partition_id = TaskContext.get().partitionId()
    vocabulary = Vocabulary(*worker_state["vocabulary"])
    encoder = worker_state["encoder"] = worker_state.get("encoder") or CachingEncoder(
        vocabulary
    )
    name = make_attempt_name(partition_id)
    n_docs = 0
    n_tokens = 0
    with (
        folder.create(f"{name}.ids") as id_file,
        folder.create(f"{name}.offsets") as offset_file,
        folder.create(f"{name}.docs") as doc_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for chunk in chain([first_chunk], chunk_iter):
            token_ids, sizes = encoder.encode(chunk["text"])
            id_file.write(token_ids)
            offset_file.write((n_tokens + np.cumsum(sizes)).astype("<u8"))
            doc_file.write(
                chunk["doc_id"].fill_null(NULL_DOC_ID).to_numpy().astype("<i8")
            )
            n_docs, n_tokens = n_docs + len(chunk), n_tokens + len(token_ids)
    manifest_entry = dict(
        part=partition_id,
        name=name,
        dtype=vocabulary.dtype,
        n_docs=n_docs,
        n_tokens=n_tokens,
    )
    yield pa.RecordBatch.from_pylist([manifest_entry])


def _read_part(
    folder: SharedFolder, name: str, dtype: str, base_offset: int
) -> Batches:
    with (
        folder.open(f"{name}.ids") as id_file,
        folder.open(f"{name}.offsets") as offset_file,
        folder.open(f"{name}.docs") as doc_file,
    ):
        offsets = np.frombuffer(offset_file.read_buffer(), "<u8").astype(np.int64)
        doc_ids = np.frombuffer(doc_file.read_buffer(), "<i8")
        sizes = np.diff(offsets)
        itemsize = np.dtype(dtype).itemsize
        if id_file.size() != offsets[-1] * itemsize or len(doc_ids) != len(sizes):
            raise ValueError(f"The files of {name} do not fit its offsets")
        for doc_slice in iter_chunk_slices(sizes, CHUNK_BYTES):
            token_ids = np.frombuffer(
                id_file.read_buffer(sizes[doc_slice].sum() * itemsize), dtype
            ).astype("<u4")
            buffers = map(
                pa.py_buffer,
                ((4 * sizes_to_offsets(sizes[doc_slice])).astype(np.int32), token_ids),
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        doc_ids[doc_slice], mask=doc_ids[doc_slice] == NULL_DOC_ID
                    ),
                    "start": base_offset + offsets[doc_slice],
                    "n_tokens": sizes[doc_slice],
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(sizes[doc_slice]), [None, *buffers]
                    ),
                }
            )
