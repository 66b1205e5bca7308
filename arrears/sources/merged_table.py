"""A crash-safe Parquet table that supports batch upserts."""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from arrears.errors import InputError
from arrears.sources import files


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table, reduced to one row per key by an associative ``combine`` function.

    A merge writes only the batch, as a new Parquet directory, so its cost scales with the batch
    rather than the table; readers combine the directories. Once a generation has ``fan_in``
    directories, they are compacted into one, keeping the count logarithmic in the number of merges.

    Files are immutable. A merge ends by creating a numbered commit file that lists the live
    directories and merged batches, so a failure before the commit leaves the table unchanged. Only
    one writer may merge at a time. It deletes the directories it wrote one merge after they are
    compacted, which gives in-flight readers a grace period.
    """

    spark: SparkSession
    path: str
    combine: Callable[[DataFrame], DataFrame]
    fan_in: int = 8
    _written: set[str] = field(default_factory=set, init=False, repr=False)

    def merged_batches(self) -> dict[str, Any]:
        """Return the metadata of the merged batches, keyed by batch name."""
        return self._last_commit()["batches"]

    def merge(self, rows: DataFrame, batches: Mapping[str, Any] | None = None) -> None:
        """Upsert rows and record their batch metadata in the same commit."""
        previous = self._last_commit()
        parts = [*previous["parts"], self._write(rows, generation=0)]
        while self._ends_in_full_generation(parts):
            compacted = self._write(
                self._read(parts[-self.fan_in :]), parts[-1]["generation"] + 1
            )
            parts[-self.fan_in :] = [compacted]
        self._commit(previous, parts, {**previous["batches"], **(batches or {})})

    def replace(self, rows: DataFrame, batches: Mapping[str, Any]) -> None:
        """Atomically overwrite the table's rows and batch metadata."""
        self._commit(
            self._last_commit(), [self._write(rows, generation=0)], dict(batches)
        )

    def read(self) -> DataFrame:
        """Read the table as of its latest commit."""
        parts = self._last_commit()["parts"]
        if not parts:
            raise InputError(f"nothing has been merged into {self.path}")
        return self.combine(self._read(parts)) if len(parts) > 1 else self._read(parts)

    def obsolete_folders(self) -> list[str]:
        """List superseded or uncommitted directories left by earlier jobs, for a retention job."""
        live_dirs = {part["folder"] for part in self._last_commit()["parts"]}
        names = files.list_names(self.spark, f"{self.path}/data")
        return [f"{self.path}/data/{name}" for name in names if name not in live_dirs]

    def _commit(
        self, previous: dict, parts: list[dict], batches: dict[str, Any]
    ) -> None:
        version = previous["number"] + 1
        commit = {"number": version, "parts": parts, "batches": batches}
        files.create_json(self.spark, self._commit_path(version), commit)
        for dir_name in self._written - {
            part["folder"] for part in [*previous["parts"], *parts]
        }:
            files.remove(self.spark, f"{self.path}/data/{dir_name}")
            self._written.remove(dir_name)

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:012d}.json"

    def _last_commit(self) -> dict:
        """Return the latest commit.

        Versions are contiguous, so an exponential search finds it without listing every commit.
        """

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._commit_path(version))

        upper_bound = next(1 << power for power in count() if is_missing(1 << power))
        latest_version = bisect_left(range(1, upper_bound), True, key=is_missing)
        if not latest_version:
            return {"number": 0, "parts": [], "batches": {}}
        return files.read_json(self.spark, self._commit_path(latest_version))

    def _ends_in_full_generation(self, parts: list[dict]) -> bool:
        return (
            sum(part["generation"] == parts[-1]["generation"] for part in parts)
            >= self.fan_in
        )

    def _read(self, parts: list[dict]) -> DataFrame:
        return self.spark.read.parquet(
            *(f"{self.path}/data/{part['folder']}" for part in parts)
        )

    def _write(self, rows: DataFrame, generation: int) -> dict:
        dir_name = uuid.uuid4().hex
        self.combine(rows).write.parquet(f"{self.path}/data/{dir_name}")
        self._written.add(dir_name)
        return {"folder": dir_name, "generation": generation}
