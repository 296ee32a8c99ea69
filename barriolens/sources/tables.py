"""Readers for stored tables, and the workspace through which a job reads them and writes new versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barriolens.operators.joins import filter_new_rows
from barriolens.runtime import new_results_folder
from barriolens.schemas import TABLE_SCHEMAS
from barriolens.sources.filesystem import Folder
from barriolens.sources.key_partitions import read_current_rows
from barriolens.sources.warehouse import Output, Warehouse

PARQUET_MAGIC = b"PAR1"


class TableError(RuntimeError):
    """Raised when a stored table cannot be opened. ``__cause__`` holds the underlying error."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table published under ``data_dir``, falling back to ``<data_dir>/<name>.parquet``."""
    warehouse = Warehouse(spark, data_dir)
    folder = Folder(spark, data_dir)
    file_name = f"{name}.parquet"
    try:
        if name in warehouse.names:
            return _read_published_table(warehouse, name)
        df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{folder.path}/{file_name}"
        )
        # With an explicit schema Spark opens files lazily, so check the magic bytes to fail fast on a truncated file.
        if folder.is_file(file_name) and not folder.ends_with(file_name, PARQUET_MAGIC):
            raise ValueError(f"{folder.path}/{file_name} is not a Parquet file.")
    except (AnalysisException, ValueError) as error:
        raise TableError(
            f"Could not open the table {name} in {data_dir}: {error}"
        ) from error
    return df


def _read_published_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a published table, dropping any internal columns added by streaming jobs."""
    df = read_current_rows(warehouse, name)
    return df.to(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else df


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so that joins with it are eliminated."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(0).selectExpr(*null_exprs).filter("false")


class Workspace(Warehouse):
    """A job's output directory, acting as a copy-on-write overlay on its data directory.

    A table is read from the data directory until the output directory has a version of it. The first run
    therefore works on copies, and later runs with the same output directory resume from what was written.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        super().__init__(spark, output_dir or new_results_folder(spark))
        self._data_dir = data_dir

    def home_of(self, name: str) -> Warehouse:
        """Return the warehouse that a table is read from."""
        return self if name in self.names else Warehouse(self.spark, self._data_dir)

    def has(self, name: str) -> bool:
        return name in self.home_of(name).names or self._is_plain_file(name)

    def table_bytes(self, name: str) -> int:
        """Return the size of a table's files in bytes, or 0 if the table does not exist."""
        warehouse = self.home_of(name)
        if name not in warehouse.names and self._is_plain_file(name):
            return Folder(self.spark, self._data_dir).size_of(f"{name}.parquet")
        return warehouse.size_of(name)

    def _is_plain_file(self, name: str) -> bool:
        return name in TABLE_SCHEMAS and Folder(self.spark, self._data_dir).exists(
            f"{name}.parquet"
        )

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a table published in this workspace, with all their columns."""
        return read_current_rows(self, name)

    def table(self, name: str) -> DataFrame:
        """Read the current rows of a table, failing if it does not exist."""
        if name in self.names:
            return _read_published_table(self, name)
        return read_table(self.spark, self._data_dir, name)

    def table_or_empty(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the current rows of a table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.table(name)
            if self.has(name)
            else empty_table(self.spark, schema or TABLE_SCHEMAS[name])
        )

    def appended(self, name: str, df: DataFrame) -> Output:
        """Return an output that appends ``df`` to a table. Existing rows are copied only on the first write."""
        if name not in self.names and self.has(name):
            return Output(name, self.table(name).unionByName(df))
        return Output(name, df, append=True)

    def logged(self, name: str, entries: DataFrame, keys: Sequence[str]) -> Output:
        """Return an output that appends only the ``entries`` with new keys to a log, so reruns are idempotent."""
        return self.appended(
            name,
            filter_new_rows(entries, self.table_or_empty(name, entries.schema), keys),
        )

    def quarantined(
        self, name: str, rejected_df: DataFrame, keys: Sequence[str]
    ) -> Output:
        """Like ``logged``, but match rejected rows on both ``keys`` and a hash of their ``original`` text."""
        digest = F.xxhash64("original").alias("_digest")
        existing_keys = self.table_or_empty(name, rejected_df.schema).select(
            *keys, digest
        )
        return self.appended(
            name,
            filter_new_rows(
                rejected_df.select("*", digest), existing_keys, [*keys, "_digest"]
            ).drop("_digest"),
        )
