"""A merge-on-read Parquet table with one row per key that supports upserts over immutable files."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platework import storage
from platework.operators.ranking import latest_per_key

# Maximum number of key hashes to broadcast when pre-filtering the table.
MAX_BROADCAST_KEYS = 4_000_000

_SNAPSHOT = "whole"
_DELTA = "changes"
_UPDATE_NAME_PATTERN = re.compile(rf"(?P<number>\d+)-(?P<kind>{_SNAPSHOT}|{_DELTA})")


@dataclass(frozen=True)
class KeyedTable:
    """A table stored as numbered versions, each a Parquet folder that becomes visible on commit.

    Most versions are deltas containing only changed rows. Every ``rewrite_every``-th is a full
    snapshot, which bounds read cost. The next write deletes the older folders that this process
    created; those left by an earlier process are not cleaned up. An interrupted write leaves the
    table unchanged. Concurrent writers are not supported.
    """

    spark: SparkSession
    location: str
    keys: Sequence[str]
    rewrite_every: int = 16
    next_number: int | None = None

    def before(self, version: int) -> Self:
        """Return the table as it was before ``version``. Writing to it creates or overwrites that version.

        Streams pass their batch ID, so a retried batch reads the same state as its first attempt
        and overwrites that attempt's output.
        """
        if version < max(self._updates(), default=0):
            raise ValueError(f"{self.location} is already past update {version}")
        return replace(self, next_number=version)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._updates())

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self._entries()

    def read_near(self, lookup_keys: DataFrame) -> DataFrame:
        """Read the current rows for ``lookup_keys``. The result may also include other rows.

        Up to ``MAX_BROADCAST_KEYS``, a broadcast semi join drops unrelated rows before they are shuffled.
        """
        if lookup_keys.count() > MAX_BROADCAST_KEYS:
            return self.read()
        hashes = F.broadcast(lookup_keys.select(F.xxhash64(*self.keys).alias("_hash")))
        hash_matches = F.xxhash64(*self.keys) == F.col("_hash")
        return self._entries(
            narrow=lambda df: df.join(hashes, hash_matches, "left_semi")
        )

    def put(self, df: DataFrame) -> None:
        """Upsert the rows of ``df``, which must have unique keys."""
        if not self.exists():
            self._write(df, _SNAPSHOT)
        elif self._number() % self.rewrite_every == 0:
            self._write(self._entries(df), _SNAPSHOT)
        else:
            self._write(df, _DELTA)

    def put_only(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._write(df, _SNAPSHOT)

    def _write(self, df: DataFrame, kind: str) -> None:
        """Write a version and delete obsolete ones, retaining its base versions in case of a batch retry."""
        oldest_in_use = min(self._updates(), default=0)
        folder = f"{self.location}/{self._number():012d}-{kind}"
        storage.make_folder(self.spark, folder)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(folder, mode="overwrite")
        for name in list(storage.list_names_descending(self.spark, self.location)):
            if (match := _UPDATE_NAME_PATTERN.fullmatch(name)) and int(
                match["number"]
            ) < oldest_in_use:
                storage.remove_if_created(self.spark, f"{self.location}/{name}")

    def _number(self) -> int:
        if self.next_number is None:
            return max(self._updates(), default=-1) + 1
        return self.next_number

    def _updates(self) -> dict[int, str]:
        """Return the committed folders from the latest snapshot onward, keyed by ascending version."""
        updates = {}
        for name in storage.list_names_descending(self.spark, self.location):
            folder = f"{self.location}/{name}"
            match = _UPDATE_NAME_PATTERN.fullmatch(name)
            is_candidate = match and int(match["number"]) != self.next_number
            if is_candidate and storage.exists(self.spark, f"{folder}/_SUCCESS"):
                updates[int(match["number"])] = folder
                if match["kind"] == _SNAPSHOT:
                    break
        return dict(sorted(updates.items()))

    def _entries(
        self,
        *pending: DataFrame,
        narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Merge the latest snapshot with committed and pending deltas, keeping the latest row per key."""
        folders = [storage.escape_glob(folder) for folder in self._updates().values()]
        if not folders:
            raise FileNotFoundError(f"no table at {self.location}")
        snapshot = self.spark.read.parquet(folders[0])
        deltas = [
            *map(self.spark.read.schema(snapshot.schema).parquet, folders[1:]),
            *pending,
        ]
        if not deltas:
            return narrow(snapshot)
        numbered = (
            delta.withColumn("_update", F.lit(index))
            for index, delta in enumerate(deltas)
        )
        changed = narrow(reduce(DataFrame.unionByName, numbered))
        join_condition = [
            F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in self.keys
        ]
        unchanged = (
            narrow(snapshot)
            .alias("old")
            .join(changed.alias("new"), join_condition, "left_anti")
        )
        return unchanged.unionByName(
            latest_per_key(changed, self.keys, ["_update"]).drop("_update")
        )
