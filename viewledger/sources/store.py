"""Versioned, copy-on-write Parquet tables with atomic row replacement.

Parquet has no DELETE, and overwriting a date partition in place would lose other accounts' rows if
the job failed partway. Instead, every write goes to a new folder and then commits a manifest of
the folders that make up the table:

    stats_photos/batch=<id>/statdate=2020-02-16/bucket=3/part-*.parquet
    stats_photos/_versions/0000000002.json

A *partition* is one day of one account bucket, and only partitions with changed rows are read and
rewritten. A failed write commits nothing, readers see the snapshot they opened, and files are
never modified or deleted. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    pmod,
    xxhash64,
)

from viewledger.operators.skew import lookup, disable_broadcast
from viewledger.schemas import TableSpec
from viewledger.sources.files import SharedPath

# The folder name that Spark uses for a null partition value.
_NULL_DAY_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Compaction threshold, so that streaming appends cannot grow the folder listing without bound.
_MAX_DIRS_PER_PARTITION = 100
# Above this many keys, use a shuffle join regardless of file size.
_MAX_BROADCAST_KEYS = 500_000
_BUCKETS_FILE = "_buckets.json"


@dataclass(frozen=True)
class Buckets:
    """The number of `userid` hash buckets for a store's tables.

    `undated` applies to tables without a date partition, such as the catalogue. `daily` applies to
    each date partition of the other tables. A daily batch job rewrites its dates for nearly all
    accounts and gains nothing from bucketing, but a stream with a short trigger interval does.
    """

    undated: int = 8
    daily: int = 1

    def __post_init__(self) -> None:
        if min(self.undated, self.daily) < 1:
            raise ValueError("a table needs at least one bucket")


@dataclass(frozen=True)
class WriteStats:
    """The number of rows a write deleted and inserted."""

    rows_deleted: int
    rows_written: int


@dataclass(frozen=True)
class KeyPartitions:
    """The partitions that a set of keys maps to, used for partition pruning.

    `levels` holds the partition columns derivable from the keys, `names` the partition paths, and
    `keys` the key count.
    """

    levels: tuple[str, ...]
    names: frozenset[str]
    keys: int

    def __contains__(self, folder: str) -> bool:
        return _get_partition_path(folder, self.levels) in self.names

    def sized(self, keys: DataFrame) -> DataFrame:
        """Return `keys`, with broadcast disabled if the key count exceeds the threshold."""
        return keys if self.keys <= _MAX_BROADCAST_KEYS else disable_broadcast(keys)


@dataclass(frozen=True)
class _TableVersion:
    """The manifest of one commit. Version 0 represents a table that was never written."""

    number: int = 0
    folders: Sequence[str] = ()
    last_serial: int | None = None

    def without(self, folders: Sequence[str]) -> list[str]:
        return sorted(set(self.folders) - set(folders))


class Table:
    """A table in a store. Reads return no rows until the first write."""

    def __init__(
        self, spark: SparkSession, path: str, spec: TableSpec, buckets: Buckets
    ):
        self.spark = spark
        self.spec = spec
        self._buckets = buckets.daily if spec.day else buckets.undated
        self._root = SharedPath(spark, path)
        self._versions = self._root / "_versions"

    def exists(self) -> bool:
        return self._current().number > 0

    def read(self, since: date | None = None) -> DataFrame:
        """Read the current snapshot. Later writes are not visible in the returned DataFrame.

        With `since`, return only rows dated on or after it. Earlier partitions are never listed.
        """
        return self._scan_since(self._current().folders, since)

    def last_serial(self) -> int:
        """Return the `serial` column's high-water mark, or 0, from the manifest when available.

        Deleting rows does not lower it, so sequence numbers are never reused.
        """
        return self._last_serial(self._current())

    def partitions_of(self, keys: DataFrame) -> KeyPartitions:
        """Return the partitions for these keys, valid for any table in the store with the same `day`."""
        levels = self._levels(keys.columns)
        counts = (
            _count_rows_per_partition(keys, levels) if levels else {"": keys.count()}
        )
        return KeyPartitions(tuple(levels), frozenset(counts), sum(counts.values()))

    def matching(
        self,
        keys: DataFrame,
        since: str | None = None,
        within: KeyPartitions | None = None,
    ) -> DataFrame:
        """Return the rows that match `keys` on all its columns, scanning only the keys' partitions.

        `since` optionally names a date column of `keys`, to match rows dated on or after it. When
        using the same keys on several tables, pass the result of `partitions_of` as `within`.
        """
        min_date = keys.agg(F.min(since)).first()[0] if since else None
        if folders := self._current().folders:
            within = within or self.partitions_of(keys)
            folders, keys = [
                folder for folder in folders if folder in within
            ], within.sized(keys)
        return self._join(self._scan_since(folders, min_date), keys, since, "left_semi")

    def create(self, df: DataFrame) -> WriteStats:
        """Create the table from `df`. Fails without making changes if the table exists."""
        if self.exists():
            raise FileExistsError(f"table {self._root} exists")
        return self.append(df)

    def append(self, df: DataFrame) -> WriteStats:
        """Append rows by column name. Missing columns are stored as null, and duplicates are kept."""
        self.compact(_MAX_DIRS_PER_PARTITION)
        version = self._current()
        return WriteStats(0, self._commit(version, version.folders, new=df))

    def append_new(self, df: DataFrame, key_columns: Sequence[str]) -> WriteStats:
        """Append only the rows whose key is not already in the table. This is idempotent."""
        existing_keys = (
            self.matching(df.select(*key_columns)).select(*key_columns).distinct()
        )
        return self.append(lookup(df, existing_keys, key_columns, "left_anti"))

    def overwrite(self, df: DataFrame) -> None:
        """Atomically replace the table's contents with `df`."""
        self._commit(self._current(), [], new=df)

    def delete(self, keys: DataFrame, since: str | None = None) -> WriteStats:
        """Delete the rows `matching` the keys. Does nothing if the table does not exist."""
        return self.replace(keys, None, since)

    def replace(
        self,
        keys: DataFrame,
        df: DataFrame | None,
        since: str | None = None,
        within: KeyPartitions | None = None,
    ) -> WriteStats:
        """Atomically delete the rows `matching` the keys and insert `df`.

        Only partitions with matching rows are rewritten. `keys` is evaluated more than once, so it
        must be deterministic.
        """
        version = self._current()
        levels = self._levels(self.spec.schema.names)
        match_counts = {}
        if version.folders:
            within = within or self.partitions_of(keys)
            match_counts = _count_rows_per_partition(
                self.matching(keys, since, within), levels
            )
        if not match_counts:
            return WriteStats(0, 0) if df is None else self.append(df)
        affected_folders = [
            folder
            for folder in version.folders
            if _get_partition_path(folder) in match_counts
        ]
        retained_rows = self._join(
            self._scan(affected_folders), within.sized(keys), since, "left_anti"
        )
        rows_written = self._commit(
            version, version.without(affected_folders), df, retained_rows
        )
        return WriteStats(sum(match_counts.values()), rows_written)

    def compact(self, min_folders: int = 2) -> None:
        """Compact every partition that appends have split across at least `min_folders` folders."""
        version = self._current()
        folder_counts = Counter(map(_get_partition_path, version.folders))
        to_compact = [
            name
            for name in version.folders
            if folder_counts[_get_partition_path(name)] >= min_folders
        ]
        if to_compact:
            self._commit(
                version, version.without(to_compact), carried=self._scan(to_compact)
            )

    def unused_folders(self) -> list[str]:
        """List folders left by replaced rows and failed writes, for an external retention job."""
        referenced = set(self._current().folders)
        all_folders = (
            f for batch in self._root.names("batch=*") for f in self._folders_of(batch)
        )
        return [
            f"{self._root}/{folder}"
            for folder in all_folders
            if folder not in referenced
        ]

    def _current(self) -> _TableVersion:
        latest_file = self._versions.last_name("*.json")
        if latest_file is None:
            return _TableVersion()
        manifest = json.loads((self._versions / latest_file).read_text())
        fields = manifest if isinstance(manifest, dict) else {"folders": manifest}
        return _TableVersion(int(latest_file.removesuffix(".json")), **fields)

    def _last_serial(self, version: _TableVersion) -> int:
        """Return the version's high-water mark, scanning the data if its manifest only lists folders."""
        if version.last_serial is None and version.folders:
            return (
                self._scan(version.folders).agg(F.max(self.spec.serial)).first()[0] or 0
            )
        return version.last_serial or 0

    def _scan_since(self, folders: Sequence[str], since: date | None) -> DataFrame:
        if since is None:
            return self._scan(folders)
        if not (date_column := self.spec.day):
            raise ValueError(f"{self.spec.name} has no days")
        candidate_folders = [
            folder
            for folder in folders
            if _may_be_on_or_after(folder, date_column, since)
        ]
        return self._scan(candidate_folders).where(col(date_column) >= since)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self._conform(self.spark.range(1).where(lit(False)).select())
        reader = self.spark.read.schema(self.spec.schema).option(
            "basePath", str(self._root)
        )
        paths = [f"{self._root}/{folder}" for folder in folders]
        return reader.parquet(*paths).select(*self.spec.schema.names)

    def _conform(self, df: DataFrame) -> DataFrame:
        input_columns = set(df.columns)
        if unknown_columns := input_columns - set(self.spec.schema.names):
            raise ValueError(
                f"{self.spec.name} has no columns {sorted(unknown_columns)}"
            )
        return df.selectExpr(
            *(
                f"CAST({f'`{field.name}`' if field.name in input_columns else 'NULL'}"
                f" AS {field.dataType.simpleString()}) AS `{field.name}`"
                for field in self.spec.schema
            )
        )

    def _join(
        self, df: DataFrame, keys: DataFrame, since: str | None, how: str
    ) -> DataFrame:
        date_condition = col(self.spec.day) >= col(since) if since else None
        return lookup(
            df,
            keys,
            [name for name in keys.columns if name != since],
            how,
            date_condition,
        )

    def _levels(self, columns: Sequence[str]) -> dict[str, Column]:
        """Return the partition expressions that can be derived from `columns`, keyed by name."""
        levels = {self.spec.day: col(self.spec.day)} if self.spec.day in columns else {}
        if self._buckets > 1 and "userid" in columns:
            levels["bucket"] = pmod(xxhash64("userid"), lit(self._buckets))
        return levels

    def _folders_of(self, batch: str) -> list[str]:
        patterns = (f"{level}=*" for level in self._levels(self.spec.schema.names))
        return self._root.names("/".join([batch, *patterns]))

    def _commit(
        self,
        version: _TableVersion,
        folders: Sequence[str],
        new: DataFrame | None = None,
        carried: DataFrame | None = None,
    ) -> int:
        """Commit `folders` plus a batch of new and carried-over rows, and return the new row count."""
        dfs = [
            self._conform(df).withColumn("is_new", lit(is_new))
            for df, is_new in ((new, True), (carried, False))
            if df is not None
        ]
        added_folders, metrics = self._write_batch(reduce(DataFrame.union, dfs))
        manifest = {"folders": [*folders, *added_folders]}
        if self.spec.serial:
            manifest["last_serial"] = max(
                self._last_serial(version), metrics["serial"] or 0
            )
        self._versions.publish(f"{version.number + 1:010d}.json", json.dumps(manifest))
        return metrics["new"]

    def _write_batch(self, df: DataFrame) -> tuple[list[str], dict[str, int]]:
        """Write an uncommitted batch and return its folders and metrics (`new` count, max `serial`)."""
        batch = f"batch=b{uuid.uuid4().hex}"
        observation = Observation()
        levels = self._levels(self.spec.schema.names)
        if levels:
            # Rebalance to avoid small files and to split partitions too large for one task.
            df = df.withColumns(levels).hint("rebalance", *levels)
        metric_exprs = [count("*").alias("rows"), count_if("is_new").alias("new")]
        if self.spec.serial:
            metric_exprs.append(F.max(self.spec.serial).alias("serial"))
        df = df.observe(observation, *metric_exprs)
        df.drop("is_new").write.partitionBy(*levels).parquet(f"{self._root}/{batch}")
        metrics = observation.get
        return self._folders_of(batch) if metrics.pop("rows") else [], metrics


def _count_rows_per_partition(
    df: DataFrame, levels: dict[str, Column]
) -> dict[str, int]:
    """Return row counts keyed by partition path, in the format of `_get_partition_path`.

    Collects at most one row per date and bucket to the driver.
    """
    counts = df.withColumns(levels).groupBy(*levels).count().where("count > 0")
    segments = (
        concat(
            lit(f"{name}="),
            coalesce(col(name).cast("string"), lit(_NULL_DAY_PARTITION)),
        )
        for name in levels
    )
    return dict(counts.select(concat_ws("/", *segments), "count").collect())


def _get_partition_path(folder: str, levels: Sequence[str] | None = None) -> str:
    """Return a folder's path relative to its batch, optionally limited to the partition `levels`."""
    segments = folder.split("/")[1:]
    return "/".join(
        segment
        for segment in segments
        if levels is None or segment.partition("=")[0] in levels
    )


def _may_be_on_or_after(folder: str, date_column: str, since: date) -> bool:
    """Return whether a folder's partition date may be on or after `since`.

    The check is conservative because only dates with four-digit years sort lexicographically.
    """
    value = _get_partition_path(folder, [date_column]).removeprefix(f"{date_column}=")
    return value != _NULL_DAY_PARTITION and not "0" <= value < since.isoformat()


class Store:
    """A folder of tables, indexed by their specs: `store[STATS_PHOTOS].read()`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @classmethod
    def create(
        cls, spark: SparkSession, path: str, buckets: Buckets = Buckets()
    ) -> Store:
        """Initialize a store with the bucket configuration that all later jobs will use."""
        if cls(spark, path).is_started():
            raise FileExistsError(f"the store {path} exists")
        SharedPath(spark, path).publish(_BUCKETS_FILE, json.dumps(asdict(buckets)))
        return cls(spark, path)

    def is_started(self) -> bool:
        root = SharedPath(self.spark, self.path)
        return (root / _BUCKETS_FILE).exists() or bool(root.names("*/_versions"))

    @cached_property
    def buckets(self) -> Buckets:
        """The bucket configuration saved at store creation. Without one, tables are not bucketed."""
        config_file = SharedPath(self.spark, self.path) / _BUCKETS_FILE
        return (
            Buckets(**json.loads(config_file.read_text()))
            if config_file.exists()
            else Buckets(1, 1)
        )

    def __getitem__(self, spec: TableSpec) -> Table:
        return Table(self.spark, f"{self.path}/{spec.name}", spec, self.buckets)
