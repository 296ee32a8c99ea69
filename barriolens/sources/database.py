"""Import tables from a relational database, such as PostgreSQL, over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from barriolens.functions.parsing import json_sql
from barriolens.schemas import LIST, TABLE_SCHEMAS, TEXT


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Cast external data to the schema of ``table_name``, filling missing columns with nulls.

    Array columns may arrive as JSON strings; blank, malformed or non-array JSON becomes an empty array.
    """

    def conform_column(field: StructField) -> Column:
        if field.name not in df.columns:
            return F.lit(None)
        if field.dataType == LIST and df.schema[field.name].dataType == TEXT:
            return F.coalesce(F.expr(json_sql(field.name)).try_cast(LIST), F.array())
        return F.col(field.name)

    return df.select(
        *(
            conform_column(field).cast(field.dataType).alias(field.name)
            for field in TABLE_SCHEMAS[table_name]
        )
    )


def read_database_table(
    spark: SparkSession,
    url: str,
    source_table: str,
    target_table: str,
    properties: Mapping[str, str],
    connections: int = 8,
) -> DataFrame:
    """Read ``source_table`` with the schema of ``target_table``, range-partitioned on ``id`` if that schema has one."""
    properties = {"preferTimestampNTZ": "true", "fetchsize": "10000", **properties}
    partition_options = {}
    if "id" in TABLE_SCHEMAS[target_table].names:
        bounds_query = (
            f"(SELECT min(id) AS low, max(id) AS high FROM {source_table}) AS bounds"
        )
        min_id, max_id = spark.read.jdbc(
            url, bounds_query, properties=properties
        ).first()
        if min_id is not None:
            partition_options = {
                "column": "id",
                "lowerBound": min_id,
                "upperBound": max_id,
                "numPartitions": connections,
            }
    return conform_to_schema(
        spark.read.jdbc(url, source_table, properties=properties, **partition_options),
        target_table,
    )
