"""Append-only Parquet tables such as Bronze, Silver and Gold."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.sql import is_in, literal
from tillwatch.schemas import Schema, to_ddl, empty
from tillwatch.sources.files import (
    HadoopFileSystem,
    publish,
    publish_partitions,
    new_staging_path,
    parse_partition_value,
)
from tillwatch.sources.generations import (
    APPEND_PREFIX,
    GENERATIONS_DIR,
    Generation,
    add_generation,
    list_append_paths,
    get_active_generations,
    list_generations,
    get_replaced_sources,
)
from tillwatch.sources.versions import read_current_version, is_versioned


class Sink(Protocol):
    """A destination that rows can be appended to."""

    def append(self, rows: DataFrame, key: str | None = None) -> bool:
        """Append rows. Return False, without evaluating them, if ``key`` was already written."""


class Table(Sink, Protocol):
    """A sink that also supports batch and streaming reads."""

    def read(self, spark: SparkSession, schema: Schema) -> DataFrame:
        """Read all rows."""

    def read_stream(
        self, spark: SparkSession, schema: Schema, checkpoint: str | None = None
    ) -> DataFrame:
        """Stream all existing rows, then each new append, for the query using ``checkpoint``."""


@dataclass(frozen=True)
class ParquetFolder:
    """A Parquet folder with one ``batch=<key>`` subfolder per append.

    An append is atomic and is skipped if its key already exists, so a retried micro-batch is
    written exactly once. Unlike with Spark's file sink, several streams and batch jobs can share a
    folder. Compaction merges appends into generations, which readers then use instead of the
    original appends.

    This class can also read any other Parquet file or folder, as well as the current version of
    a table from ``versions``. ``stream_options`` are passed to Spark's file source.
    """

    path: str
    partition_by: str | None = None
    stream_options: Mapping[str, object] = field(default_factory=dict)

    def append(self, rows: DataFrame, key: str | None = None) -> bool:
        name = f"{APPEND_PREFIX}{key or uuid.uuid4()}"
        if not self.partition_by:
            return publish(rows, self.path, name)
        publish_partitions(rows, self.path, name, self.partition_by)
        return True

    def replace(self, rows: DataFrame, now: datetime) -> None:
        """Replace the table's contents with a new generation. Later appends add to these rows."""
        fs = HadoopFileSystem(rows.sparkSession, self.path)
        staging_path = new_staging_path(self.path)
        generations = list_generations(fs, self.path)
        replaced_parts = self.parts(fs, generations)
        rows.write.parquet(staging_path, partitionBy=self.partition_by)
        add_generation(fs, self.path, staging_path, generations, replaced_parts, now)

    def read(self, spark: SparkSession, schema: Schema) -> DataFrame:
        fs = HadoopFileSystem(spark, self.path)
        if not fs.exists(self.path):
            return empty(spark, schema)
        if is_versioned(fs, self.path):
            return read_current_version(spark, self.path, schema)
        if generations := list_generations(fs, self.path):
            return self.read_parts(spark, schema, self.parts(fs, generations))
        reader = spark.read.schema(to_ddl(schema)).options(**self._layout(fs))
        return reader.parquet(self.path).selectExpr(*schema)

    def parts(
        self, fs: HadoopFileSystem, generations: Sequence[Generation]
    ) -> list[str]:
        """List the active generations and uncompacted appends that together hold each row once."""
        return get_active_generations(generations) + sorted(
            set(list_append_paths(fs, self.path)) - get_replaced_sources(generations)
        )

    def read_parts(
        self, spark: SparkSession, schema: Schema, names: Sequence[str]
    ) -> DataFrame:
        """Read the given subset of :meth:`parts`."""
        generation_options = {"basePath": f"{self.path}/{GENERATIONS_DIR}"}
        append_options = {
            "basePath": self.path,
            **self._layout(HadoopFileSystem(spark, self.path)),
        }
        rows = empty(spark, schema)
        for is_generation, options in (
            (True, generation_options),
            (False, append_options),
        ):
            matching_names = [
                name
                for name in names
                if name.startswith(GENERATIONS_DIR) == is_generation
            ]
            if matching_names:
                reader = spark.read.schema(to_ddl(schema)).options(**options)
                parts_df = reader.parquet(
                    *(f"{self.path}/{name}" for name in matching_names)
                )
                rows = rows.union(
                    parts_df.select(*(f"`{column}`" for column in schema))
                )
        return rows

    def read_stream(
        self, spark: SparkSession, schema: Schema, checkpoint: str | None = None
    ) -> DataFrame:
        """Stream the table. A new stream reads the existing generations, then only appends."""
        fs = HadoopFileSystem(spark, self.path)
        if is_versioned(fs, self.path):
            raise ValueError(
                f"{self.path} is replaced rather than appended to; it has no stream"
            )
        if fs.is_file(self.path):
            # The file source only accepts a single file if its path is a glob pattern.
            source_path = f"{self.path[:-1]}[{self.path[-1]}]"
        else:
            source_path = self.path
            fs.make_folder(source_path)
        # Spark puts partition columns last once it discovers them, possibly after the stream starts.
        data_schema = {
            name: data_type
            for name, data_type in schema.items()
            if name != self.partition_by
        }

        def read_parquet_stream(
            pattern: str, read_schema: Schema, **options: object
        ) -> DataFrame:
            reader = spark.readStream.schema(to_ddl(read_schema))
            return reader.options(**options, **self.stream_options).parquet(pattern)

        appends_df = read_parquet_stream(
            source_path,
            {**data_schema, **schema, "batch": "string"},
            **self._layout(fs),
        )
        generations = list_generations(fs, self.path)
        if not generations or not (
            start_generation := self._first_generation(
                spark, generations[-1], checkpoint
            )
        ):
            return appends_df.selectExpr(*schema)
        # Skip later generations: the stream has read, or will read, their rows as appends.
        generations = [
            generation
            for generation in generations
            if generation.name <= start_generation
        ]
        history_df = read_parquet_stream(
            f"{self.path}/{{{','.join(sorted({*get_active_generations(generations), start_generation}))}}}",
            {**data_schema, "generation": "string", **schema},
            basePath=f"{self.path}/{GENERATIONS_DIR}",
        )
        if replaced_appends := get_replaced_sources(generations).intersection(
            list_append_paths(fs, self.path)
        ):
            appends_df = appends_df.filter(
                f"NOT {is_in(self._append_of_row(fs), replaced_appends)}"
            )
        return appends_df.selectExpr(*schema).union(history_df.selectExpr(*schema))

    def _first_generation(
        self, spark: SparkSession, latest_generation: Generation, checkpoint: str | None
    ) -> str | None:
        """Return the latest generation as of the stream's first micro-batch, if there was one."""
        if checkpoint is None:
            raise ValueError(
                f"{self.path} has been compacted; name the stream's checkpoint"
            )
        checkpoint_fs = HadoopFileSystem(spark, checkpoint)
        if not checkpoint_fs.has_match(f"{checkpoint}/offsets/[0-9]*"):
            checkpoint_fs.make_folder(
                f"{checkpoint}/started_at={parse_partition_value(latest_generation.name)}"
            )
        start_markers = checkpoint_fs.matching(f"{checkpoint}/started_at=*")
        return (
            f"{GENERATIONS_DIR}/generation={parse_partition_value(start_markers[-1])}"
            if start_markers
            else None
        )

    def _append_of_row(self, fs: HadoopFileSystem) -> str:
        root = urlsplit(fs.uri(self.path)).path + "/"
        path, root = (
            f"url_decode(replace({uri}, '+', '%2B'))"
            for uri in ("_metadata.file_path", literal(root))
        )
        relative_path = f"substring({path}, instr({path}, {root}) + length({root}))"
        return (
            f"regexp_replace({relative_path}, '((^|/){APPEND_PREFIX}[^/]*)/.*', '$1')"
        )

    def _layout(self, fs: HadoopFileSystem) -> dict[str, bool]:
        """Return reader options that enable recursive lookup if there are top-level Parquet files.

        Partition discovery would skip files that another writer left next to the batch folders.
        """
        return {"recursiveFileLookup": fs.has_match(f"{self.path}/*.parquet")}
