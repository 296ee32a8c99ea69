"""Spark helpers shared by the operators: row keys, Arrow UDFs over text, and aggregating counts into arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barriolens.llm.arrays import CHUNK_BYTES, chunk_slices
from barriolens.operators.joins import broadcast_if_small

ROW_KEY = "row_key"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def row_key(id_column: str, *input_columns: Column | str) -> Column:
    """Build a join key from a row's id and a hash of the ``input_columns`` that an operator reads.

    Operators work on narrow tables and join back to the texts on this key, which distinguishes rows even
    when ids are null or duplicated. Operators treat rows with the same key as duplicates.
    """
    # Keep the hash nullable, as it is when read from a table: a nullability cast would make joins reshuffle the texts.
    content_hash = F.nullifzero(
        F.xxhash64(*input_columns, *map(F.isnull, input_columns))
    )
    return F.struct(F.col(id_column).alias("id"), content_hash.alias("content")).alias(
        ROW_KEY
    )


def unused_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def revise(
    df: DataFrame,
    join_key: Column,
    results: DataFrame,
    transform: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Left-join ``results`` to ``df`` and apply ``transform``, passing the result as a struct (null if unmatched).

    ``results`` must have at most one row per ``ROW_KEY``. The texts are shuffled only if it is too large to broadcast.
    """
    key_column = unused_name(df, "_key")
    result_column = unused_name(df, "_finding")
    lookup = broadcast_if_small(
        results.select(
            F.col(ROW_KEY).alias(key_column),
            _non_key_struct(results).alias(result_column),
        )
    )
    keyed = df.withColumn(key_column, join_key)
    joined = keyed.join(lookup, keyed[key_column] == lookup[key_column], "left").drop(
        key_column
    )
    return transform(joined, F.col(result_column)).drop(result_column)


def _non_key_struct(df: DataFrame) -> Column:
    return F.struct(*(name for name in df.columns if name != ROW_KEY))


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting columns with the same names."""
    name = unused_name(df, "_fields")
    with_struct = df.withColumn(name, struct)
    return with_struct.withColumns(
        {field: F.col(name)[field] for field in with_struct.schema[name].dataType.names}
    ).drop(name)


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column, return_type: str
) -> Column:
    """Apply an array-to-array function to a text column as an Arrow UDF, in size-bounded chunks."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk_slice]) for chunk_slice in chunk_slices(texts)]
        )

    # Mark the UDF nondeterministic, or the optimizer would copy the call into filters and evaluate it twice.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(text)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to record batches in chunks, bounded by the size of the texts in the first column."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in chunk_slices(batch.column(0), max_bytes):
                yield func(batch[chunk_slice])

    return df.mapInArrow(process_partition, schema)


def count_cells(
    df: DataFrame,
    get_cell_indices: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Aggregate counts over all rows into a fixed-shape array. The first column of ``df`` must hold the texts.

    ``get_cell_indices`` returns the flat indices to increment for a batch. Each task emits its own partial counts.
    """
    totals = np.zeros(shape, np.int64)
    size = totals.size

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for chunk_slice in chunk_slices(batch.column(0)):
                np.add.at(counts, get_cell_indices(batch[chunk_slice]), 1)
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_cells, "count": counts[nonzero_cells]})

    summed = (
        df.mapInArrow(count_partition, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    totals.flat[summed.column(0).to_numpy()] = summed.column(1).to_numpy()
    return totals
