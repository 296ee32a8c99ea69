"""Tests that reading a JSON or CSV file in splits matches a whole-file read. All files are synthetic."""

import csv
import io
import json
import random
import tracemalloc
from datetime import datetime

import pytest
from hypothesis import strategies as st
from barriolens.operators.staging import STAGED_POSTS, staged_rows
from barriolens.schemas import POST_FIELDS
from barriolens.sources.csv_rows import read_csv_rows
from barriolens.sources.folders import read_raw_folder, read_staged_csv
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    read_stored_rows,
    collect_sorted_values,
)

NOON = datetime(2025, 7, 1, 12)

SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(-1e30, 1e30)
    | st.text('[]{}",\\\n🌞ñ a', max_size=30)
)
VALUES = st.recursive(
    SCALARS,
    lambda children: st.lists(children) | st.dictionaries(st.text("ab]"), children),
    max_leaves=12,
)
CORRUPTION_TOKENS = st.sampled_from(["", *'[]{},"\\e.', "NaN", "\x0c"])


def split_into_chunks(text: str, size: int):
    return (text[start : start + size] for start in range(0, len(text), size))


def test_file_id_is_derived_from_content(spark, tmp_path):
    def get_file_ids(body: str) -> list[int]:
        (tmp_path / "s.json").write_text(body)
        return collect_sorted_values(
            read_raw_folder(spark, str(tmp_path), NOON), "file_id"
        )

    assert read_raw_folder(spark, str(tmp_path), NOON).isEmpty()
    assert get_file_ids("[1]") == get_file_ids("[1]") != get_file_ids("[2]")


@pytest.mark.parametrize("block_bytes", [23, 1 << 20])
def test_csv_rows_match_sequential_reader(
    spark, tmp_path, configure, many_tasks, block_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": str(block_bytes)})
    rng = random.Random(2)
    tokens = ['"', '"', '""', ",", ',"', '",', "\n", "\r\n", "\n\n", "a", "ñ "]
    texts = ["".join(rng.choices(tokens, k=250)) for _ in range(6)]
    texts.append('h\n"' + "a,b\n" * 40 + '",x"y\nlast')
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_bytes(f"{text}z".encode())

    def parse_csv(text: str) -> list[list[str]]:
        return [row for row in csv.reader(io.StringIO(text, newline="")) if row]

    actual = collect_sorted_values(
        read_csv_rows(spark, [str(tmp_path)]), "path", "row_no", "original"
    )
    expected = [
        (row_no, [row])
        for text in texts
        for row_no, row in enumerate(parse_csv(f"{text}z"))
    ]
    assert [(row_no, parse_csv(original)) for _, row_no, original in actual] == expected


def test_parallel_staged_csv_read_matches_whole_file_read(
    spark, sample_dir, tmp_path, configure
):
    files = read_stored_rows(sample_dir, "staged_files")
    body = "".join(
        file["body"] for file in files if file["file_name"] == STAGED_POSTS.name
    )
    (tmp_path / STAGED_POSTS.name).write_bytes(body.encode())
    configure({"spark.sql.files.maxPartitionBytes": str(len(body) // 40)})
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() >= 40
    whole_file_df = make_df(
        spark,
        "staged_files",
        [{"staged_at": NOON, "file_name": STAGED_POSTS.name, "body": body}],
    )
    split_df = read_staged_csv(
        spark, str(tmp_path), STAGED_POSTS.name, list(POST_FIELDS), NOON
    )
    assert_same_rows(split_df, collect_rows(staged_rows(whole_file_df, STAGED_POSTS)))
