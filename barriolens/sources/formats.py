"""File formats, configured so that text round-trips unchanged."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from barriolens.operators.joins import join_skew_aware
from barriolens.runtime import checkpoint, get_shuffle_partitions
from barriolens.schemas import LIST, TEXT
from barriolens.sources.filesystem import Folder

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Most readers cannot split a multiline CSV file, so limit the size of staged files.
ROWS_PER_STAGED_FILE = 200_000

_TIME_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_COLLECTION_OPENING = '{"type":"FeatureCollection","features":[\n'
_COLLECTION_CLOSING = "\n]}"

# Use LF line endings: with CRLF the writer would also rewrite the line breaks inside values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    **_TIME_OPTIONS,
}


@dataclass(frozen=True)
class FileFormat:
    """A function that writes a DataFrame to a new directory, and the Spark data source that reads it back.

    ``write`` may return metadata, which is published with the table.
    """

    source: str
    write: Callable[[DataFrame, str], Mapping | None]


def read_files(
    spark: SparkSession,
    source: str,
    schema: StructType,
    paths: Sequence[str],
    base_path: str,
) -> DataFrame:
    """Read files written by a ``FileFormat`` under ``base_path``. In CSV, null and empty strings both read as ''."""
    if source != "csv":
        return spark.read.load(
            list(paths), source, schema, basePath=base_path, **_TIME_OPTIONS
        )
    array_columns = _array_columns(schema)
    csv_schema = StructType(
        [
            StructField(field.name, TEXT) if field.name in array_columns else field
            for field in schema
        ]
    )
    df = spark.read.load(
        list(paths),
        source,
        csv_schema,
        basePath=base_path,
        multiLine=True,
        **_CSV_OPTIONS,
    )
    return df.withColumns(
        {name: F.from_json(name, LIST) for name in array_columns}
    ).fillna("")


def _array_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, ArrayType)]


def _csv_writer(frame: DataFrame) -> DataFrameWriter:
    serialized_df = frame.withColumns(
        {name: F.to_json(name) for name in _array_columns(frame.schema)}
    )
    return serialized_df.write.options(**_CSV_OPTIONS)


def _write_spreadsheet_csv(frame: DataFrame, path: str) -> None:
    first_column = frame.columns[0]
    _csv_writer(
        frame.withColumnRenamed(first_column, BYTE_ORDER_MARK + first_column)
    ).csv(path)


def _write_json(frame: DataFrame, path: str) -> None:
    frame.write.options(ignoreNullFields=False, **_TIME_OPTIONS).json(path)


def file_label(keys: Sequence[str]) -> Column:
    """Build a file name label from a truncated ASCII slug of the keys and a hash that prevents collisions."""
    normalized = F.translate(F.lower(F.concat_ws("-", *keys)), "áéíóúüñ", "aeiouun")
    slug = F.substring(F.regexp_replace(normalized, "[^a-z0-9]+", "-"), 1, 80)
    return F.concat_ws(
        "-", slug, F.substring(F.sha2(F.to_json(F.struct(*keys)), 256), 1, 32)
    )


def _write_geojson(features: DataFrame, path: str) -> None:
    """Write complete FeatureCollections on the executors, one feature per line. The driver only renames the files."""
    folder = Folder(features.sparkSession, path)
    *keys, feature_column = features.columns
    labelled_df = features.select(
        file_label(keys).alias("label"), F.col(feature_column).alias("feature")
    )
    window = Window.partitionBy("label").orderBy("feature")
    numbered_df = labelled_df.withColumns(
        {
            "place": F.row_number().over(window),
            "is_last": F.lead("feature").over(window).isNull(),
        }
    )
    prefix = F.when(F.col("place") == 1, _COLLECTION_OPENING).otherwise("")
    suffix = F.when(F.col("is_last"), _COLLECTION_CLOSING).otherwise(",")
    lines = numbered_df.sortWithinPartitions("label", "place").select(
        "label", F.concat(prefix, "feature", suffix)
    )
    lines.write.partitionBy("label").option("maxRecordsPerFile", 0).text(
        folder.claim("_parts"), compression="none"
    )

    labels = [
        name.removeprefix("label=")
        for name in folder.names_in("_parts")
        if name.startswith("label=")
    ]
    for label in labels:
        (part_file,) = (
            name
            for name in folder.names_in(f"_parts/label={label}")
            if name.startswith("part-")
        )
        folder.rename(f"_parts/label={label}/{part_file}", f"part-{label}.geojson")
    if not labels:
        folder.write_text(
            "part-empty.geojson", f"{_COLLECTION_OPENING}{_COLLECTION_CLOSING}\n"
        )
    folder.remove_if_own("_parts")


PARQUET = FileFormat("parquet", lambda frame, path: frame.write.parquet(path))

# UTF-8 with a header, even when there are no rows. Arrays are serialized as JSON strings.
CSV = FileFormat("csv", lambda frame, path: _csv_writer(frame).csv(path))

# CSV with a leading byte order mark, so that spreadsheet applications detect UTF-8.
SPREADSHEET_CSV = FileFormat("csv", _write_spreadsheet_csv)

# One JSON record per line, null fields included.
JSON = FileFormat("json", _write_json)

# Expects key columns followed by a column of serialized GeoJSON features. Writes one *.geojson file with a
# FeatureCollection per key, or a single empty collection if there are no rows.
GEOJSON = FileFormat("text", _write_geojson)


def partitioned_csv(partitions: DataFrame) -> FileFormat:
    """Return a CSV format with one directory per distinct row of ``partitions``. Empty partitions get only a header."""
    keys = partitions.columns

    def write(frame: DataFrame, path: str) -> None:
        if partitions.isEmpty():
            return CSV.write(frame.drop(*keys), path)
        frame = checkpoint(frame)
        file_counts = checkpoint(
            frame.groupBy(*keys).agg(
                F.ceil(F.count("*") / ROWS_PER_STAGED_FILE).alias("_files")
            )
        )
        # Repartition explicitly: write cost scales with the file count, which adaptive execution does not account for.
        salted_df = join_skew_aware(
            frame.withColumn("_draw", F.xxhash64("*")), file_counts, keys, salt="_draw"
        )
        repartitioned_df = salted_df.repartition(
            get_shuffle_partitions(frame.sparkSession), *keys, F.pmod("_draw", "_files")
        )
        writer = _csv_writer(repartitioned_df.drop("_draw", "_files")).option(
            "maxRecordsPerFile", ROWS_PER_STAGED_FILE
        )
        writer.partitionBy(*keys).csv(path)
        header_columns = [
            F.lit(name).alias(name) for name in frame.columns if name not in keys
        ]
        empty_partitions = partitions.distinct().join(file_counts, keys, "left_anti")
        empty_partitions.select(*keys, *header_columns).write.partitionBy(*keys).csv(
            path, mode="append", lineSep="\n"
        )

    return FileFormat("csv", write)
