"""Remove boilerplate lines that appear on many sites, using only built-in Spark functions.

A line repeated within one site may be content, while a line shared by many sites is boilerplate. Each task builds
a HyperLogLog sketch of the sites per line hash and the aggregation merges them, so the state per line is bounded
regardless of its site count. Only lines whose estimate is close to the threshold get an exact distinct count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barriolens.llm.frames import ROW_KEY, revise, row_key
from barriolens.operators.joins import join_skew_aware
from barriolens.runtime import scratch_table

BLANKS = " \t\r\x0b\x0c\xa0"

# Estimates within this many standard errors of the threshold are verified with an exact count.
SKETCH_ERROR_MARGIN = 6


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 5,
    sketch_bits: int = 12,
    *,
    spare_one_copy: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` distinct sites from every text.

    Returns every input row with its text cleaned, plus ``n_lines`` and ``n_removed``, which overwrite existing
    columns of those names. Texts are split on line feeds, and lines are trimmed and compared by a 64-bit hash.
    The remaining lines keep their order and content, for texts of any length. A document duplicated across many
    sites would be emptied on all of them; ``spare_one_copy`` keeps the copy with the smallest id intact.

    Blank lines are always kept. A null text stays null with 0 lines, and a text with every line removed becomes ''.
    Null sites are not counted, but their rows are still cleaned. Null ids and duplicate rows are cleaned like any
    other row and do not inflate the site count. Empty input returns no rows.
    """
    if min_sites < 2:
        raise ValueError("A line must be on at least two sites to be shared.")
    key = row_key(id_column, text_column)
    site = F.col(site_column).cast("string").alias("site")
    lines = docs.select(key, site, F.split(text_column, "\n").alias("lines"))
    occurrences = scratch_table(
        lines.select(ROW_KEY, "site", F.posexplode("lines").alias("line_no", "line"))
        .withColumn("line", F.btrim("line", F.lit(BLANKS)))
        .filter("line <> ''")
        .select(ROW_KEY, "site", "line_no", F.xxhash64("line").alias("line_hash"))
    )
    common_lines = find_common_lines(occurrences, min_sites, sketch_bits)
    boilerplate = join_skew_aware(
        occurrences, common_lines, ["line_hash"], salt=ROW_KEY
    )
    removals = boilerplate.groupBy(ROW_KEY).agg(
        F.collect_set("line_no").alias("line_nos")
    )
    if spare_one_copy:
        removals = _exclude_first_copies(scratch_table(removals), occurrences)
    return revise(
        docs,
        key,
        removals,
        lambda df, removal: _remove_lines(df, text_column, removal["line_nos"]),
    )


def find_common_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int = 12
) -> DataFrame:
    """Return the ``line_hash`` values that occur with at least ``min_sites`` distinct ``site`` values.

    Each sketch has ``2 ** sketch_bits`` registers. Fewer registers use less space but require more exact counts.
    """
    # Hash the site because the sketch ignores empty strings.
    line_sites = occurrences.filter("site IS NOT NULL").select(
        "line_hash", F.xxhash64("site").alias("site"), ROW_KEY
    )
    margin = 1 + SKETCH_ERROR_MARGIN * min_sites * 1.04 / math.sqrt(1 << sketch_bits)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    approx_counts = line_sites.groupBy("line_hash").agg(estimate.alias("sites"))
    candidates = scratch_table(
        approx_counts.filter(F.col("sites") >= min_sites - margin)
    )
    is_certain = F.col("sites") > min_sites + margin
    borderline = join_skew_aware(
        line_sites,
        candidates.filter(~is_certain).select("line_hash"),
        ["line_hash"],
        salt=ROW_KEY,
    )
    exact_counts = borderline.groupBy("line_hash").agg(
        F.count_distinct("site").alias("sites")
    )
    return (
        candidates.filter(is_certain)
        .union(exact_counts.filter(F.col("sites") >= min_sites))
        .select("line_hash")
    )


def _exclude_first_copies(removals: DataFrame, occurrences: DataFrame) -> DataFrame:
    """For each text that would lose all its lines, drop the row with the smallest id (nulls last) from ``removals``."""
    line_counts = occurrences.groupBy(ROW_KEY).agg(
        F.size(F.collect_set("line_no")).alias("lines")
    )
    fully_removed = removals.join(line_counts, ROW_KEY).filter("size(line_nos) = lines")
    first_key = F.min_by(ROW_KEY, F.struct(F.isnull(f"{ROW_KEY}.id"), ROW_KEY)).alias(
        ROW_KEY
    )
    return removals.join(
        fully_removed.groupBy(f"{ROW_KEY}.content").agg(first_key), ROW_KEY, "left_anti"
    )


def _remove_lines(df: DataFrame, text_column: str, line_nos: Column) -> DataFrame:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = F.array_except(
            F.sequence(F.lit(0), F.array_size(lines) - 1), line_nos
        )
        return F.array_join(
            F.transform(remaining_line_nos, lambda line_no: F.get(lines, line_no)), "\n"
        )

    # Bind the lines in a lambda. As a column, a later filter would inline them and split the text once per line.
    all_lines = F.split(text_column, "\n")
    cleaned = F.transform(F.array(all_lines), join_remaining_lines)[0]
    return df.withColumns(
        {
            text_column: F.when(line_nos.isNull(), F.col(text_column)).otherwise(
                cleaned
            ),
            "n_lines": F.coalesce(F.array_size(all_lines), F.lit(0)),
            "n_removed": F.coalesce(F.array_size(line_nos), F.lit(0)),
        }
    )
