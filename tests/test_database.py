"""Test that relational database rows are cast to the table schemas. JDBC is stubbed, so no database is needed."""

from pyspark.sql import DataFrameReader

from barriolens.schemas import TABLE_SCHEMAS
from barriolens.sources.database import read_database_table


def test_jdbc_read_partitions_by_id_and_parses_json_arrays_leniently(
    spark, monkeypatch
):
    keywords = ['["agua", 7]', '["agua", ', '{"a": 1}', "", None]
    jdbc_calls = []

    def stub_jdbc(_, url, table, properties, **partition_options):
        jdbc_calls.append(partition_options)
        if table != "posts":
            return spark.sql("SELECT 0, 4")
        return spark.createDataFrame(
            enumerate(keywords), "id int, extracted_keywords string"
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", stub_jdbc)
    posts_df = read_database_table(
        spark, "jdbc:stub", "posts", "community_content", {}, connections=2
    )
    assert jdbc_calls[-1] == {
        "column": "id",
        "lowerBound": 0,
        "upperBound": 4,
        "numPartitions": 2,
    }
    assert (
        posts_df.schema.simpleString()
        == TABLE_SCHEMAS["community_content"].simpleString()
    )
    assert [row.extracted_keywords for row in posts_df.orderBy("id").collect()] == [
        ["agua", "7"],
        [],
        [],
        [],
        [],
    ]
