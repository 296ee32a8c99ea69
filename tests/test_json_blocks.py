"""Tests that parallel reads of a JSON array match a sequential parse. All files, even corrupt ones, are synthetic."""

import json
import random
from datetime import datetime

import pytest
from barriolens.sources.folders import read_raw_folder
from barriolens.streaming.ingest import incremental_ingest

NOON = datetime(2025, 7, 1, 12)

EDGE_CASE_TEXTS = [
    f"[{' ' * 90}]",
    f"{' ' * 90}[1, 2, 3]",
    f"[1,{' ' * 90},2]",
    f"[{' ' * 90},1]",
    f"[1,{' ' * 90}]",
    f"[{'1,' * 45}",
    f"[{'1,' * 45}2],[{'3,' * 45}4]",
    f"[{'1,' * 45}2]]",
    json.dumps(["\\" * 200, '\\"' * 90, "," * 90, 1]),
    json.dumps({f"k{i}": [i, {}] for i in range(30)}),
    json.dumps([[[i, [i]] for i in range(40)], "🌞" * 50]),
]


def generate_json_value(rng: random.Random, depth: int = 0):
    text = "".join(rng.choices('[]{}",\\\n🌞ñ a', k=rng.randrange(9)))
    children = [
        generate_json_value(rng, depth + 1) for _ in range(rng.randrange(4 - depth))
    ]
    fields = {f"{text}{i}": value for i, value in enumerate(children)}
    return rng.choice([text, text, rng.random(), None, children, fields])


def generate_json_files(count: int) -> list[bytes]:
    rng = random.Random(5)
    files = [text.encode() for text in EDGE_CASE_TEXTS]
    for _ in range(count):
        items = [generate_json_value(rng) for _ in range(rng.randrange(12))]
        data = json.dumps(
            items, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.3
        ).encode()
        offset = rng.randrange(len(data))
        corrupt_bytes = bytes(rng.choices(b'[]{},"\\\xf0\x9f', k=rng.randrange(2)))
        files += [
            data,
            data[:offset] + corrupt_bytes + data[offset + rng.randrange(3) :],
        ]
    return files


def test_item_indexes_are_preserved_across_default_size_blocks(spark, tmp_path):
    records = [{"no": i, "title": '"casa", [x] ' * 70} for i in range(30_000)]
    (tmp_path / "s.json").write_text(json.dumps(records))
    parts_df = read_raw_folder(spark, str(tmp_path), NOON)
    items_df = parts_df.selectExpr(
        "items_before",
        "posexplode(from_json(body, 'array<struct<no: int>>').no) AS (place, no)",
    )
    counts = items_df.selectExpr(
        "count(*)", "count(DISTINCT no)", "count_if(no = items_before + place)"
    ).first()
    assert tuple(counts) == (30_000,) * 3
