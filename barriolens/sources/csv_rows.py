"""Split multiline CSV files into rows, using multiple tasks per file.

Spark reads a multiline CSV file in one task, because a task starting mid-file cannot tell whether it is inside quotes.
This module reads the file as blocks of plain text lines and evaluates each block for both possible initial quote
states. A prefix scan over the block summaries then resolves the actual state. Only multiline rows are reassembled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from barriolens.operators.joins import join_skew_aware
from barriolens.runtime import scratch_table

# A quote opens a quoted field only at the start of the field. Any quote after its closing quote is literal text.
_QUOTED_FIELD_PREFIX = r'"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_FIELD_PREFIX}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PREFIX}\z'
)

# Quote states at the start or end of a line or block. They also index the arrays holding one value per initial state.
OUTSIDE, INSIDE = STATES = (0, 1)


def read_csv_rows(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the file ``path``, zero-based ``row_no`` and ``original`` text of every CSV row under ``paths``.

    A row ends at a line feed outside quotes, and a trailing carriage return is stripped. Blank lines are
    skipped, and an unclosed quote consumes the rest of its file.
    """
    lines = _scan_lines(spark, paths)
    file_window = Window.partitionBy("path").orderBy("block")
    summaries = lines.groupBy("path", "block").agg(
        F.max_by(F.struct("ends", "rows"), "position").alias("last")
    )
    block_starts = _with_start_states(
        summaries.select("path", "block", "last.*"), file_window
    ).select("path", "block", F.col("starts")[OUTSIDE].alias("start"), "rows")
    row_offset = F.coalesce(
        F.sum(F.expr("rows[start]")).over(_preceding_rows_window(file_window)), F.lit(0)
    )
    block_starts = block_starts.select(
        "path", "block", "start", row_offset.alias("earlier")
    )
    numbered_lines = join_skew_aware(
        lines, block_starts, ["path", "block"], salt="position"
    ).selectExpr(
        "path",
        "earlier + rows[start] - 1 AS row_no",
        "struct(block, position, line) AS piece",
        f"starts[start] = {OUTSIDE} AND ends[start] = {OUTSIDE} AS is_whole",
        "is_blank",
    )
    single_line_rows = numbered_lines.filter("is_whole AND NOT is_blank").selectExpr(
        "path", "row_no", "piece.line AS original"
    )
    multiline_text = F.array_join(F.sort_array(F.collect_list("piece"))["line"], "\n")
    rows = single_line_rows.union(
        numbered_lines.filter("NOT is_whole")
        .groupBy("path", "row_no")
        .agg(multiline_text)
    )
    return rows.withColumn("original", F.regexp_replace("original", r"\r\z", ""))


def _scan_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return each line's start and end quote states and running row count, for both initial states of its block."""
    line = F.col("line")
    block_window = Window.partitionBy("path", "block").orderBy("position")
    lines = spark.read.text(
        list(paths), lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS position",
        "value AS line",
        r"value IN ('', '\r') AS is_blank",
    )
    transition = F.array(
        *(
            text.rlike(_UNCLOSED_QUOTE_PATTERN).cast("int")
            for text in (line, F.concat(F.lit('"'), line))
        )
    )
    transition = F.when(line.contains('"'), transition).otherwise(F.lit(list(STATES)))
    lines = _with_start_states(lines.withColumn("ends", transition), block_window)
    row_counts = (
        F.expr(f"count_if(starts[{state}] = {OUTSIDE} AND NOT is_blank)").over(
            block_window
        )
        for state in STATES
    )
    end_states = (F.expr(f"ends[starts[{state}]]") for state in STATES)
    return scratch_table(
        lines.withColumns({"rows": F.array(*row_counts), "ends": F.array(*end_states)})
    )


def _with_start_states(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Prefix-scan the transitions in ``ends`` to add ``starts``, the state before each one for both initial states.

    A transition preserves the state, flips it, or resets it to a constant. The current state is therefore the value
    of the last reset, with all subsequent flips applied.
    """
    from_outside, from_inside = (F.col("ends")[state] for state in STATES)
    flip_count = F.count_if(from_outside > from_inside).over(
        _preceding_rows_window(window)
    )
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside + F.col("flips")), True
    ).over(_preceding_rows_window(window))
    start_states = (
        ((F.coalesce("last_set", F.lit(state)) + F.col("flips")) % 2).cast("int")
        for state in STATES
    )
    scanned_df = transitions.withColumn("flips", flip_count).withColumn(
        "last_set", last_reset
    )
    return scanned_df.select(
        *transitions.columns, F.array(*start_states).alias("starts")
    )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
