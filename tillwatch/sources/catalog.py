"""Catalog tables, accessed by name. The caller's session supplies the catalog and credentials."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.sql import literal
from tillwatch.schemas import Schema, to_ddl, empty
from tillwatch.sources.files import HadoopFileSystem, get_parent_path

ICEBERG = "iceberg"
FORMATS = (ICEBERG, "parquet", "orc")

_WRITE_KEY_PROPERTY = "tillwatch-write-key"


@dataclass(frozen=True)
class CatalogTable:
    """A table named ``<catalog>.<namespace>.<table>``, created on first write."""

    name: str

    def exists(self, spark: SparkSession) -> bool:
        return spark.catalog.tableExists(self.name)

    def read(self, spark: SparkSession, schema: Schema) -> DataFrame:
        if not self.exists(spark):
            return empty(spark, schema)
        spark.catalog.refreshTable(self.name)
        return spark.table(self.name).selectExpr(*schema)

    def _create(self, spark: SparkSession, schema: Schema, clauses: str) -> None:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.name.rpartition('.')[0]}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(schema)}) {clauses}"
        )


@dataclass(frozen=True)
class IcebergTable(CatalogTable):
    """An Iceberg table. Append keys are stored in snapshot summaries to make retries idempotent."""

    def read_stream(
        self, spark: SparkSession, schema: Schema, checkpoint: str | None = None
    ) -> DataFrame:
        self._create(spark, schema, f"USING {ICEBERG}")
        return spark.readStream.table(self.name).selectExpr(*schema)

    def append(self, rows: DataFrame, key: str | None = None) -> bool:
        self._create(rows.sparkSession, dict(rows.dtypes), f"USING {ICEBERG}")
        snapshots = rows.sparkSession.table(f"{self.name}.snapshots")
        if (
            key
            and not snapshots.filter(
                f"summary['{_WRITE_KEY_PROPERTY}'] = {literal(key)}"
            ).isEmpty()
        ):
            return False
        rows.writeTo(self.name).option(
            f"snapshot-property.{_WRITE_KEY_PROPERTY}", key or ""
        ).append()
        return True

    def replace(self, rows: DataFrame) -> DataFrame:
        self._create(rows.sparkSession, dict(rows.dtypes), f"USING {ICEBERG}")
        rows.writeTo(self.name).using(ICEBERG).replace()
        return self.read(rows.sparkSession, dict(rows.dtypes))


@dataclass(frozen=True)
class FileTable(CatalogTable):
    """An external table at ``location``, registered in Spark's session catalog or a Hive metastore.

    Each write goes to a new folder and is committed by pointing the catalog at it. Catalog readers
    therefore never see partial writes, even on object stores without atomic renames. Streams read
    the files directly and may see duplicate rows if a writer fails mid-commit.
    """

    file_format: str
    location: str

    def read_stream(
        self, spark: SparkSession, schema: Schema, checkpoint: str | None = None
    ) -> DataFrame:
        HadoopFileSystem(spark, self.location).make_folder(self.location)
        reader = spark.readStream.schema(to_ddl(schema)).option(
            "recursiveFileLookup", True
        )
        return reader.load(self.location, self.file_format)

    def append(self, rows: DataFrame, key: str | None = None) -> bool:
        """Append the rows as the partition ``batch = key``, unless it already exists."""
        spark = rows.sparkSession
        key = key or str(uuid.uuid4())
        clauses = f"{self._storage(self.location)} PARTITIONED BY (batch)"
        self._create(spark, {**dict(rows.dtypes), "batch": "string"}, clauses)
        partition_spec = f"PARTITION (batch = {literal(key)})"
        if spark.sql(f"SHOW PARTITIONS {self.name} {partition_spec}").collect():
            return False
        batch_path = f"{self.location}/batch={key}"
        success_markers = HadoopFileSystem(spark, batch_path).matching(
            f"{batch_path}/*/_SUCCESS"
        )
        folder = (
            get_parent_path(success_markers[0])
            if success_markers
            else self._write(rows, batch_path)
        )
        spark.sql(
            f"ALTER TABLE {self.name} ADD {partition_spec} LOCATION {literal(folder)}"
        )
        return not success_markers

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with rows of the same schema and return its new contents."""
        spark = rows.sparkSession
        schema = dict(rows.dtypes)
        if self.exists(spark) and dict(spark.table(self.name).dtypes) != schema:
            raise ValueError(f"The new rows do not have the columns of {self.name}")
        folder = self._write(rows, self.location)
        self._create(spark, schema, self._storage(folder))
        spark.sql(f"ALTER TABLE {self.name} SET LOCATION {literal(folder)}")
        return self.read(spark, schema)

    def _storage(self, folder: str) -> str:
        return f"USING {self.file_format} LOCATION {literal(folder)}"

    def _write(self, rows: DataFrame, parent: str) -> str:
        folder = f"{parent}/{uuid.uuid4().hex}"
        rows.write.save(folder, self.file_format)
        return folder


@dataclass(frozen=True)
class Namespace:
    """A namespace whose tables share a format. Iceberg manages its own file locations."""

    name: str
    table_format: str
    location: str

    def table(self, name: str) -> IcebergTable | FileTable:
        if self.table_format == ICEBERG:
            return IcebergTable(f"{self.name}.{name}")
        return FileTable(
            f"{self.name}.{name}", self.table_format, f"{self.location}/{name}"
        )

    def publish_view(self, spark: SparkSession, name: str, query: str) -> DataFrame:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.name}")
        spark.sql(f"CREATE OR REPLACE VIEW {self.name}.{name} AS {query}")
        return spark.table(f"{self.name}.{name}")
