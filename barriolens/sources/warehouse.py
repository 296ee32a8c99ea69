"""Atomic multi-table commits.

Each write goes to a new directory, ``<root>/<table>/batch=<number>-<tag>``, and becomes visible once a manifest
referencing it is committed to ``<root>/_manifests``. A job that fails before the commit leaves the previous snapshot
current. Files are never modified or deleted, so readers get snapshot isolation. Assumes a single writer per root.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barriolens.runtime import run_concurrently
from barriolens.schemas import TEXT
from barriolens.sources.filesystem import Folder
from barriolens.sources.formats import PARQUET, FileFormat, read_files

logger = logging.getLogger(__name__)

MANIFESTS_DIR = "_manifests"
BATCH_COLUMN = "batch"


@dataclass(frozen=True)
class Output:
    """A pending write that overwrites or appends to a published table."""

    name: str
    rows: DataFrame
    file_format: FileFormat = PARQUET
    append: bool = False


class Warehouse:
    """A snapshot of the tables under a root directory, as of construction or the last ``publish``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self._manifest = {"number": 0, "tables": {}, "progress": {}}
        manifest_files = [
            name
            for name in self._folder.names_in(MANIFESTS_DIR)
            if name.endswith(".json")
        ]
        if manifest_files:
            self._manifest = json.loads(
                self._folder.read_text(f"{MANIFESTS_DIR}/{manifest_files[-1]}")
            )

    @property
    def root(self) -> str:
        return self._folder.path

    @property
    def names(self) -> list[str]:
        return sorted(self._manifest["tables"])

    @property
    def progress(self) -> Mapping[str, int]:
        """The last committed micro-batch ID for each stream."""
        return self._manifest["progress"]

    def batches(self, name: str) -> list[str]:
        """Return the table's current batches in commit order, or an empty list if it is not published here."""
        return self._manifest["tables"].get(name, {}).get("batches", [])

    @property
    def next_number(self) -> int:
        """The batch number that the next ``publish`` will write."""
        return self._manifest["number"] + 1

    def batches_up_to(self, name: str, batch_number: int) -> list[str]:
        return [
            batch
            for batch in self.batches(name)
            if int(batch.partition("-")[0]) <= batch_number
        ]

    def notes(self, name: str) -> Mapping[str, Any]:
        """Return the file format metadata recorded by the table's last write."""
        return self._manifest["tables"].get(name, {}).get("notes") or {}

    def paths(self, name: str) -> list[str]:
        return [
            f"{self.root}/{name}/{BATCH_COLUMN}={batch}" for batch in self.batches(name)
        ]

    def size_of(self, name: str) -> int:
        return sum(
            self._folder.size_of(f"{name}/{BATCH_COLUMN}={batch}")
            for batch in self.batches(name)
        )

    def read(self, name: str) -> DataFrame:
        """Read all rows from the table's current batch directories."""
        return self.read_batches(name).drop(BATCH_COLUMN)

    def read_batches(
        self, name: str, subfolders: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the table with its ``batch`` column, optionally limited to the given subfolders of each batch."""
        table_entry, paths = self._manifest["tables"][name], self.paths(name)
        if subfolders is not None:
            subpaths = (
                f"{path.removeprefix(self.root)}/{subfolder}"
                for path in paths
                for subfolder in subfolders
            )
            paths = [self.root + path for path in subpaths if self._folder.exists(path)]
        schema = StructType.fromJson(table_entry["schema"]).add(BATCH_COLUMN, TEXT)
        return read_files(
            self.spark, table_entry["source"], schema, paths, f"{self.root}/{name}"
        )

    def publish(
        self, *outputs: Output, progress: Mapping[str, int] | None = None
    ) -> None:
        """Write all ``outputs``, then commit them atomically with the stream's ``progress``."""
        batch_number = self.next_number
        batch = f"{batch_number:08d}-{uuid.uuid4().hex[:8]}"
        entries = run_concurrently(
            self.spark, [partial(self._write, output, batch) for output in outputs]
        )
        tables = self._manifest["tables"] | {
            output.name: entry for output, entry in zip(outputs, entries)
        }
        manifest = {
            "number": batch_number,
            "tables": tables,
            "progress": {**self.progress, **(progress or {})},
        }
        temp_path = f"{MANIFESTS_DIR}/{batch}.draft"
        self._folder.write_text(temp_path, json.dumps(manifest))
        self._folder.rename(temp_path, f"{MANIFESTS_DIR}/{batch_number:08d}.json")
        self._manifest = manifest
        for output in outputs:
            logger.info("Published %s", self.paths(output.name)[-1])

    def _write(self, output: Output, batch: str) -> dict[str, Any]:
        metadata = output.file_format.write(
            output.rows, f"{self.root}/{output.name}/{BATCH_COLUMN}={batch}"
        )
        return {
            "source": output.file_format.source,
            "schema": output.rows.schema.jsonValue(),
            "batches": (
                [*self.batches(output.name), batch] if output.append else [batch]
            ),
            "notes": metadata,
        }
