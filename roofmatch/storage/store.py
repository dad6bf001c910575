"""Parquet table store with atomic multi-table commits.

Each commit writes new Parquet directories, then publishes a small JSON manifest listing the
directories of every table. Readers use the latest manifest, so they never see a failed or partial
write, and write cost scales with the size of the change rather than the table. Files are never
modified in place or deleted.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from roofmatch.session import run_together
from roofmatch.storage.files import Location
from roofmatch.storage.scratch import stage

# Above this limit, all parts but the first are compacted to keep manifests small and reads cheap.
MAX_PARTS = 12

type Pick = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class Change:
    """Rows to append to or upsert into a table.

    Rows are appended unless ``key`` is set, in which case they are upserted. If given, ``replaces``
    specifies the keys to overwrite instead; keys that have no new rows are deleted. The ``order``
    of a table's first change sets the sort order of all its files, which enables data skipping.
    Set ``well_spread`` for large, well-partitioned data to sort each file without a shuffle.
    """

    rows: DataFrame
    key: Sequence[str] = ()
    replaces: DataFrame | None = None
    order: Sequence[str] = ()
    well_spread: bool = False


class Store:
    """Single-writer store that keeps tables and the writing job's progress in one directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._n_commits = len(Location(spark, f"{self.path}/commits").children())

    def progress(self) -> dict[str, Any]:
        """Return the committed job progress, which is empty for a new store."""
        return self._latest()["progress"]

    def has(self, table: str) -> bool:
        """Return whether the table exists as of the latest commit."""
        return table in self._latest()["tables"]

    def read(self, table: str, row_filter: Pick = _identity) -> DataFrame:
        """Read a snapshot of the table at the latest commit, unaffected by later commits.

        ``row_filter`` runs before the anti join that drops superseded rows, to keep the join small.
        """
        entry = self._latest()["tables"][table]
        return self._current_rows(entry, entry["parts"], row_filter)

    def commit(self, changes: Mapping[str, Change], **progress: Any) -> None:
        """Atomically apply changes to any number of tables and record job progress."""
        manifest = self._latest()
        for table, change in changes.items():
            schema = change.rows.schema.jsonValue()
            sort_columns = list(change.order)
            new_entry = {
                "schema": schema,
                "key": [],
                "order": sort_columns,
                "parts": [],
            }
            manifest["tables"].setdefault(table, new_entry)
        entries = manifest["tables"]
        write_tasks = (
            partial(self._add, table, entries[table], changes[table])
            for table in changes
        )
        run_together(self.spark, write_tasks)
        manifest["progress"].update(progress)
        self._publish(manifest)

    def compact(self, table: str) -> None:
        """Rewrite a table as a single part. Use when its deltas are large relative to the base."""
        manifest = self._latest()
        entry = manifest["tables"][table]
        entry["parts"] = [
            self._write(table, entry, Change(self.read(table)), rebalance=True)
        ]
        self._publish(manifest)

    def _record(self, number: int) -> Location:
        return Location(self.spark, f"{self.path}/commits/{number:010d}.json")

    def _latest(self) -> dict:
        while self._record(self._n_commits + 1).exists():
            self._n_commits += 1
        if not self._n_commits:
            return {"number": 0, "progress": {}, "tables": {}}
        return json.loads(self._record(self._n_commits).read_text())

    def _publish(self, manifest: dict) -> None:
        """Publish the manifest as the next commit. Fails if another writer committed first."""
        number = manifest["number"] + 1
        self._record(number).publish_text(json.dumps({**manifest, "number": number}))

    def _add(self, table: str, entry: dict, change: Change) -> None:
        """Write a change as a new part. Above ``MAX_PARTS``, compact all parts but the first."""
        entry["key"], parts = list(change.key) or entry["key"], entry["parts"]
        parts.append(self._write(table, entry, change, rebalance=bool(change.key)))
        if len(parts) > MAX_PARTS:
            parts[1:] = [
                self._write(
                    table, entry, self._merged(entry, parts[1:]), rebalance=True
                )
            ]

    def _write(self, table: str, entry: dict, change: Change, rebalance: bool) -> dict:
        folder = f"{table}/{uuid.uuid4().hex}"
        rows = change.rows
        sort_columns = entry.get("order")
        if change.well_spread:
            rows = rows.sortWithinPartitions(*sort_columns) if sort_columns else rows
        elif sort_columns:
            # Range partitioning samples its input, so stage the rows to avoid computing them twice.
            rows = (
                stage(rows)
                .repartitionByRange(*sort_columns)
                .sortWithinPartitions(*sort_columns)
            )
        elif rebalance:
            rows = rows.hint("rebalance")
        part = {"rows": folder, "replaces": folder if change.key else None}
        outputs = {folder: rows}
        if change.replaces is not None:
            part["replaces"] = f"{folder}-keys"
            outputs[part["replaces"]] = change.replaces.select(*change.key).distinct()
        run_together(
            self.spark, (partial(self._write_folder, *item) for item in outputs.items())
        )
        return part

    def _write_folder(self, folder: str, rows: DataFrame) -> None:
        rows.write.parquet(f"{self.path}/{folder}", compression="zstd")

    def _scan(self, entry: dict, *folders: str) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(entry["schema"]))
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def _scan_numbered(self, entry: dict, folders: list[str | None]) -> DataFrame:
        part_dfs = [
            self._scan(entry, folder).withColumn("part_no", lit(part_no))
            for part_no, folder in enumerate(folders)
            if folder
        ]
        return reduce(DataFrame.unionByName, part_dfs)

    def _current_rows(
        self, entry: dict, parts: list[dict], row_filter: Pick = _identity
    ) -> DataFrame:
        """Merge the parts on read, dropping rows whose key is superseded by a later part."""
        data_folders = [part["rows"] for part in parts]
        key_folders = [None, *(part["replaces"] for part in parts[1:])]
        if not any(key_folders):
            return row_filter(self._scan(entry, *data_folders))
        rows = row_filter(self._scan_numbered(entry, data_folders)).alias("stored")
        replaced_keys = self._scan_numbered(entry, key_folders).alias("later")
        keys_match = " AND ".join(
            f"stored.{name} = later.{name}" for name in entry["key"]
        )
        is_replaced = expr(f"{keys_match} AND stored.part_no < later.part_no")
        return rows.join(replaced_keys, is_replaced, "left_anti").drop("part_no")

    def _merged(self, entry: dict, parts: list[dict]) -> Change:
        """Merge several parts into a single equivalent change."""
        rows = self._current_rows(entry, parts)
        key_folders = [part["replaces"] for part in parts if part["replaces"]]
        if not key_folders:
            return Change(rows)
        return Change(rows, entry["key"], self._scan(entry, *key_folders))
