"""A versioned Parquet table that stays readable during overwrites, appends and upserts.

Every write goes to a new folder under ``data/`` and is then published by a small commit file under
``commits/``. An interrupted write leaves the table unchanged, and a DataFrame read earlier keeps its snapshot.
Only one job may write to a table at a time.

The commit file records the ``time_id`` ranges in each folder, so reads that filter by time id can skip the
other folders. Similarly sized folders are merged as they accumulate (size-tiered compaction). The folder count, the
commit file size and the number of times a row is rewritten therefore grow logarithmically with the number of writes.
"""

from __future__ import annotations

import dataclasses
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickvol.sources import files
from tickvol.sources.id_ranges import IdRanges
from tickvol.workspace import create_small_df

TIME = "time_id"

# Both the row count ratio between size tiers and the number of folders in a tier that triggers compaction.
FOLDERS_PER_TIER = 8

_ROWS_PER_FILE = 4_000_000
_VERSION = "_version"


class StoredTable:
    """A versioned table at ``path``. ``key`` is required only for upserts.

    A write can record a ``position``: the job's offset in its source, such as a streaming batch
    id. A restarted job uses it to skip data that is already committed.

    By default nothing is deleted. With ``keep_versions``, the commit files and data folders written by this instance
    are deleted once none of the latest ``keep_versions`` versions references them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        keep_versions: int | None = None,
    ):
        if keep_versions is not None and keep_versions < 1:
            raise ValueError(
                f"the current version must be kept, got keep_versions={keep_versions}"
            )
        self.spark = spark
        self.path = path
        self.keep_versions = keep_versions
        self._own_folders: dict[str, files.NewPath] = {}
        self._last_needed_by: dict[int, list[files.NewPath]] = defaultdict(list)
        commits = files.list_names(spark, files.join(path, "commits"))
        if commits:
            self._state = files.read_json(
                spark, files.join(path, "commits", commits[-1])
            )
        else:
            self._state = {
                "version": 0,
                "position": -1,
                "key": [],
                "schema": None,
                "parts": [],
                "upserts": [],
            }
        self.key = list(key) or self._state["key"]

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._state["version"]

    @property
    def position(self) -> int:
        """The latest committed source position, or -1 if none was recorded."""
        return self._state["position"]

    @property
    def time_ranges(self) -> list[IdRanges]:
        """The time id ranges of each folder that has them recorded."""
        return [
            ranges
            for entry in self._state["parts"] + self._state["upserts"]
            if (ranges := _time_ranges(entry))
        ]

    def read(
        self,
        since_version: int = 0,
        within: IdRanges | None = None,
        until_version: int | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally only those written after ``since_version`` with a time id in ``within``.

        ``until_version`` excludes rows written after that version. It is supported only for tables without upserts.
        """
        if not self.exists:
            raise FileNotFoundError(f"there is no stored table at {self.path}")
        parts, upserts = (
            [
                entry
                for entry in self._state[kind]
                if entry["version"] > since_version and _may_contain(entry, within)
            ]
            for kind in ("parts", "upserts")
        )
        if until_version is not None:
            if self._state["upserts"]:
                raise ValueError(
                    f"the table at {self.path} has upserts, so it cannot be read up to a version"
                )
            df = self._scan(
                [part for part in parts if _min_version(part) <= until_version],
                within,
                since_version,
            )
            return df.where(
                f"{_VERSION} IS NULL OR {_VERSION} <= {until_version}"
            ).drop(_VERSION)
        base = (
            self._scan(parts, within, since_version).drop(_VERSION)
            if since_version
            else self._scan(parts, within)
        )
        if not upserts:
            return base
        changes = self._scan(upserts, within, since_version)
        latest_changes = (self._newest(changes) if len(upserts) > 1 else changes).drop(
            _VERSION
        )
        return (
            latest_changes.unionByName(base.join(changes, self.key, "left_anti"))
            if parts
            else latest_changes
        )

    def replace(
        self,
        rows: DataFrame,
        position: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with ``rows``."""
        self._commit(
            rows.schema, position, parts=[self._write(rows, partition_by)], upserts=[]
        )

    def append(self, rows: DataFrame, position: int | None = None) -> None:
        """Append ``rows`` to a table without a key."""
        self._commit(
            rows.schema,
            position,
            parts=self._added(self._state["parts"], rows, lambda df: df),
        )

    def upsert(self, rows: DataFrame, position: int | None = None) -> None:
        """Upsert ``rows``, which must be unique by key. Changes are merged on read."""
        if not self.key:
            raise ValueError(f"the table at {self.path} has no key to upsert by")
        if not self.exists:
            self.replace(rows, position)
            return
        self._commit(
            rows.schema,
            position,
            upserts=self._added(self._state["upserts"], rows, self._newest),
        )

    def compact(self) -> None:
        """Rewrite the current rows as a single part, so that reads no longer need to merge."""
        self.replace(self.read())

    def unused_folders(self) -> list[str]:
        """List the data folders that the current version does not reference, for a retention job to expire."""
        referenced = {
            entry["folder"].partition("/")[0]
            for entry in self._state["parts"] + self._state["upserts"]
        }
        names = files.list_names(self.spark, files.join(self.path, "data"))
        return [
            files.join(self.path, "data", name)
            for name in names
            if name not in referenced
        ]

    def _added(
        self,
        entries: list[dict],
        rows: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
    ) -> list[dict]:
        """Write ``rows``, compact any tiers that become full and return the updated entries.

        Each row stores its version, so any of the folders can be compacted together.
        """
        new_entry = self._write(
            rows.withColumn(_VERSION, F.lit(self.version + 1).cast("bigint"))
        )
        while new_entry["n_rows"]:
            tier_entries = [
                *(entry for entry in entries if _tier(entry) == _tier(new_entry)),
                new_entry,
            ]
            if len(tier_entries) < FOLDERS_PER_TIER:
                return [*entries, new_entry]
            entries = [entry for entry in entries if entry not in tier_entries]
            n_files = math.ceil(
                sum(entry["n_rows"] for entry in tier_entries) / _ROWS_PER_FILE
            )
            new_entry = self._write(
                merge(self._scan(tier_entries, since_version=0)).coalesce(n_files)
            )
            new_entry["oldest_version"] = min(map(_min_version, tier_entries))
        return entries

    def _scan(
        self,
        entries: list[dict],
        within: IdRanges | None = None,
        since_version: int | None = None,
    ) -> DataFrame:
        """Read the data folders listed in ``entries``.

        With ``since_version``, return only later rows and include ``_VERSION`` (null for rows written by ``replace``).
        """
        schema = StructType.fromJson(self._state["schema"])
        schema = schema if since_version is None else schema.add(_VERSION, "long")
        if not entries:
            return create_small_df(self.spark, [], schema)
        folders = [files.join(self.path, "data", entry["folder"]) for entry in entries]
        df = self.spark.read.schema(schema).parquet(*folders)
        if since_version:
            df = df.where(f"{_VERSION} IS NULL OR {_VERSION} > {since_version}")
        return df.where(within.holds(TIME)) if within else df

    def _newest(self, changes: DataFrame) -> DataFrame:
        value_columns = [name for name in changes.columns if name not in self.key]
        latest_df = changes.groupBy(*self.key).agg(
            F.max_by(F.struct(*value_columns), _VERSION).alias("row")
        )
        return latest_df.select(
            *(name if name in self.key else f"row.{name}" for name in changes.columns)
        )

    def _write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> dict:
        version = self.version + 1
        entry = {
            "version": version,
            "oldest_version": version,
            "folder": f"{version:010d}-{uuid.uuid4().hex[:8]}",
        }
        folder = files.NewPath(
            self.spark, files.join(self.path, "data"), entry["folder"]
        )
        if self.keep_versions:
            self._own_folders[entry["folder"]] = folder
        # An upsert can change a row's time id unless it is part of the key.
        track_time_ranges = TIME in (self.key or rows.columns) and not partition_by
        output_df = rows.sortWithinPartitions(TIME) if track_time_ranges else rows
        output_df.write.parquet(folder.path, partitionBy=list(partition_by) or None)
        written_df = self.spark.read.schema(rows.schema).parquet(folder.path)
        if track_time_ranges:
            entry["times"] = dataclasses.asdict(IdRanges.of(written_df, TIME))
        if _VERSION in rows.columns:
            entry["n_rows"] = (
                entry["times"]["n_rows"] if track_time_ranges else written_df.count()
            )
        return entry

    def _commit(
        self, schema: StructType, position: int | None, **updates: list[dict]
    ) -> None:
        state = {
            **self._state,
            **updates,
            "version": self.version + 1,
            "key": self.key,
            "schema": schema.jsonValue(),
        }
        if position is not None:
            state["position"] = position
        commits_path = files.join(self.path, "commits")
        commit_file = files.NewPath(
            self.spark, commits_path, f"{state['version']:010d}.json"
        )
        if self.exists and not files.exists(
            self.spark, files.join(commits_path, f"{self.version:010d}.json")
        ):
            raise FileExistsError(
                f"another writer has moved {self.path} far past version {self.version}"
            )
        files.write_json(self.spark, commit_file.path, state)
        self._state = state
        if self.keep_versions:
            self._expire(commit_file)

    def _expire(self, commit_file: files.NewPath) -> None:
        self._last_needed_by[self.version].append(commit_file)
        referenced = {
            entry["folder"] for entry in self._state["parts"] + self._state["upserts"]
        }
        self._last_needed_by[self.version - 1] += map(
            self._own_folders.pop, self._own_folders.keys() - referenced
        )
        for expired in self._last_needed_by.pop(self.version - self.keep_versions, []):
            expired.remove()


def _tier(entry: dict) -> int | None:
    return (
        int(math.log(entry["n_rows"], FOLDERS_PER_TIER)) if "n_rows" in entry else None
    )


def _min_version(entry: dict) -> int:
    """Return a lower bound on the folder's row versions. A compacted folder with no recorded bound may hold any."""
    return entry.get("oldest_version", 0 if "n_rows" in entry else entry["version"])


def _time_ranges(entry: dict) -> IdRanges | None:
    return IdRanges(**entry["times"]) if "times" in entry else None


def _may_contain(entry: dict, time_filter: IdRanges | None) -> bool:
    return (
        time_filter is None
        or "times" not in entry
        or _time_ranges(entry).overlaps(time_filter)
    )
