"""Detect periodic runs of words, such as those produced by looping text generators and broken templates.

Periods are bucketed into octaves. For each octave, a document is split into overlapping tiles, which ``run_tiles``
processes independently. The part of a run found in one tile is a fragment; fragments are shuffled by document and
period, then merged. This takes O(n log n) for n words, regardless of period, and spreads long texts across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barriolens.llm import arrays
from barriolens.llm.frames import ROW_KEY, revise, row_key
from barriolens.llm.run_tiles import Octave, cut_tiles, solve_tiles

RUNS_TYPE = "array<struct<start: long, length: long, period: long>>"


@dataclass(frozen=True)
class RunSearchConfig:
    """Run detection settings. A run spans at least ``min_length`` words and ``min_repeats`` times its smallest period.

    ``tile_words`` and ``spread_bytes`` only affect performance. A tile covers ``tile_words`` words, or more in high
    octaves. Tiles of texts larger than ``spread_bytes`` are repartitioned across tasks; the rest are not shuffled.
    """

    min_length: int = 24
    min_repeats: int = 3
    tile_words: int = 1 << 14
    spread_bytes: int = arrays.CHUNK_BYTES
    id_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self):
        if self.min_repeats < 2 or self.tile_words < 1:
            raise ValueError(
                "A run needs at least two repeats, and a tile at least one word."
            )

    @property
    def key(self) -> Column:
        return row_key(self.id_column, self.text_column)

    def octave(self, number: int) -> Octave:
        return Octave(number, self.min_length, self.min_repeats, self.tile_words)


def find_runs(
    docs: DataFrame, search: RunSearchConfig = RunSearchConfig()
) -> DataFrame:
    """Return one row per run: ``row_key``, the id, and the 0-based ``start``, ``length`` and ``period`` in words.

    Words are split on ASCII whitespace and compared exactly. In a run, words ``period`` apart are equal,
    no smaller period fits, and neither adjacent word extends it. Runs may overlap or be nested.

    Texts are never truncated, and null or blank texts have no runs. Null ids are preserved. Different texts with
    the same id are processed separately, and runs from duplicate rows are deduplicated. Other columns are ignored;
    empty input returns no rows.
    """
    texts = docs.select(F.col(search.text_column).alias("text"), search.key)
    key_field = f"{ROW_KEY} {texts.schema[ROW_KEY].dataType.simpleString()}"
    tile_schema = f"symbols binary, {key_field}, octave long, core long"
    fragment_schema = f"{key_field}, period long, start long, stop long"
    split = partial(_tile_batches, search=search)
    solve = partial(_find_run_fragments, search=search)

    is_large = F.octet_length("text") > search.spread_bytes
    shuffled_tiles = (
        texts.filter(is_large)
        .mapInArrow(split, tile_schema)
        .repartition(ROW_KEY, "octave", "core")
    )
    local_fragments = texts.filter(~is_large).mapInArrow(
        lambda batches: solve(split(batches)), fragment_schema
    )
    fragments = local_fragments.union(shuffled_tiles.mapInArrow(solve, fragment_schema))
    doc_id = F.col(ROW_KEY)["id"].alias(search.id_column)
    return _merge_fragments(fragments.distinct()).select(
        ROW_KEY, doc_id, "start", "length", "period"
    )


def collapse_runs(
    docs: DataFrame, search: RunSearchConfig = RunSearchConfig()
) -> DataFrame:
    """Add ``runs``, sorted by start and then period, and the ``collapsed`` text to every input row.

    Collapsing drops the words after the first period of each run and joins the rest with single spaces. A null or
    blank text has no runs and collapses to ''. Duplicate rows each get the result. Existing columns with these two
    names are overwritten, all others are preserved, and empty input returns no rows.
    """
    ordered = F.sort_array(F.collect_list(F.struct("start", "period", "length")))
    runs_col = F.transform(
        ordered, lambda run: F.struct(run["start"], run["length"], run["period"])
    ).cast(RUNS_TYPE)
    runs_df = find_runs(docs, search).groupBy(ROW_KEY).agg(runs_col.alias("runs"))
    collapse_udf = F.arrow_udf(_collapse_texts, "string").asNondeterministic()

    def add_run_columns(df: DataFrame, result: Column) -> DataFrame:
        runs = F.coalesce(result["runs"], F.array().cast(RUNS_TYPE))
        return df.withColumns(
            {"runs": runs, "collapsed": collapse_udf(F.col(search.text_column), runs)}
        )

    return revise(docs, search.key, runs_df, add_run_columns)


def strongest_run(runs: Column) -> Column:
    """Return the first run with the highest length-to-period ratio, compared exactly, or null if there are none."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_repeats)


def _tile_batches(
    batches: Iterator[pa.RecordBatch], search: RunSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Split texts into dictionary-encoded tiles. All tiles of a text share a dictionary, so word ids never collide."""
    for chunk in (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in arrays.chunk_slices(batch["text"])
    ):
        words = arrays.split_words(chunk["text"], arrays.NON_WHITESPACE)
        symbols = words.values.dictionary_encode().indices.to_numpy()
        octave = search.octave(0)
        while octave.shortest_run <= words.counts.max(initial=0):
            text_indices, core_starts, tiles = cut_tiles(symbols, words.offsets, octave)
            keys = chunk[ROW_KEY].take(text_indices)
            octave_numbers = np.full(len(core_starts), octave.number)
            yield pa.record_batch(
                {
                    "symbols": tiles,
                    ROW_KEY: keys,
                    "octave": octave_numbers,
                    "core": core_starts,
                }
            )
            octave = search.octave(octave.number + 1)


def _find_run_fragments(
    batches: Iterator[pa.RecordBatch], search: RunSearchConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = arrays.equal_run_offsets(batch["octave"].to_numpy())
        for tiles in map(batch.slice, offsets[:-1], np.diff(offsets)):
            octave = search.octave(tiles["octave"][0].as_py())
            tile_indices, period, start, stop = solve_tiles(
                tiles["symbols"], tiles["core"].to_numpy(), octave
            ).T
            keys = tiles[ROW_KEY].take(tile_indices)
            yield pa.record_batch(
                {ROW_KEY: keys, "period": period, "start": start, "stop": stop}
            )


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent fragments. They cover words that recur a period later, so a run adds one period."""
    window = Window.partitionBy(ROW_KEY, "period").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fragments.withColumn(
            "opens_run", F.coalesce(F.col("start") > prev_max_stop, F.lit(True))
        )
        .withColumn("run_no", F.count_if("opens_run").over(window))
        .groupBy(ROW_KEY, "period", "run_no")
        .agg(
            F.min("start").alias("start"),
            F.expr("max(stop) - min(start) + period AS length"),
        )
    )


def _collapse_texts(texts: pa.Array, runs: pa.Array) -> pa.Array:
    def collapse_chunk(chunk: slice) -> pa.Array:
        words = arrays.split_words(texts[chunk], arrays.NON_WHITESPACE)
        flat_runs = runs[chunk].flatten()
        starts = (
            np.repeat(words.offsets[:-1], runs[chunk].value_lengths())
            + flat_runs.field("start").to_numpy()
        )
        coverage_deltas = np.zeros(len(words.values) + 1, np.int64)
        np.add.at(coverage_deltas, starts + flat_runs.field("period").to_numpy(), 1)
        np.add.at(coverage_deltas, starts + flat_runs.field("length").to_numpy(), -1)
        is_kept = np.cumsum(coverage_deltas[:-1]) == 0
        kept_words = arrays.list_array(
            words.values.filter(is_kept),
            arrays.lengths_to_offsets(is_kept)[words.offsets],
        )
        return pc.binary_join(kept_words, b" ").view(pa.string())

    return pa.concat_arrays(
        [collapse_chunk(chunk) for chunk in arrays.chunk_slices(texts)]
    )
