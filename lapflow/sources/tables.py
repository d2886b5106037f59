"""Parquet tables with atomic multi-table transactions.

A transaction writes only new rows and tombstones for deleted keys, so its cost scales with the change rather than
the table size. Reads scan the committed directories and apply any tombstones with a single join (merge-on-read).
"""

from collections.abc import Callable, Sequence
from copy import deepcopy
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lapflow.operators.joins import LargeRaceSet, Races, keep_races, skip_other_races
from lapflow.runtime import run_concurrently
from lapflow.sources.buckets import BucketSpec, drop_catalog_table
from lapflow.sources.files import FileStore
from lapflow.sources.schemas import BIGINT, INT
from lapflow.sources.versions import Version, VersionedFolder

WRITE_VERSION_COLUMN = "written_in_version"
# Partitioning by race would create millions of small files, so a partition holds a block of 2 ** 10 consecutive IDs.
RACE_BLOCK, RACE_BLOCK_BITS = "race_block", 10
# A single task sorts each bucket on write and again on aggregation, so a bucket is sized to fit in task memory.
ROWS_PER_BUCKET = 1_000_000


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and the key used for upserts and deletes.

    The table can be ``partitioned`` by race block and bucketed on the ``bucketed_by`` columns. Its
    ``derived`` columns are computed from the other columns on every write.
    """

    schema: StructType
    key: Sequence[str]
    partitioned: bool = False
    bucketed_by: Sequence[str] = ()
    derived: dict[str, Column] | None = None

    def buckets(self, n_buckets: int) -> BucketSpec:
        """Build the bucket spec, sorting by race first so that Parquet statistics allow data skipping."""
        sort_cols = [
            name
            for name in dict.fromkeys(["race_id", *self.bucketed_by])
            if name in self.schema.names
        ]
        return BucketSpec(
            n_buckets,
            self.bucketed_by,
            sort_cols,
            [RACE_BLOCK] if self.partitioned else [],
        )


class TableSet:
    """Named tables under one root directory. A table that was never written reads as empty.

    Bucketed tables use ``n_buckets``, which defaults to the previous count, or initially to one per core. Directories
    with different bucket counts read correctly but require a shuffle until ``compact`` rewrites them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: dict[str, TableSpec],
        n_buckets: int | None = None,
    ):
        self.spark = spark
        self.tables = tables
        self.n_buckets = n_buckets
        self.folder = VersionedFolder(spark, root)
        self._files = FileStore(spark, self.folder.root)
        self._written_for: dict[str, int] = {}

    def snapshot(self) -> "Snapshot":
        """Return a snapshot of all tables at the latest version, isolated from later commits."""
        return Snapshot(self, self.folder.latest())

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def begin(self) -> "Change":
        """Begin a transaction. Its writes are not visible until ``commit``."""
        return Change(self, self.snapshot())

    def compact(self, last_folders: int | None = None) -> None:
        """Rewrite each table into a single directory without deleted rows, which speeds up reads.

        With ``last_folders``, an append-only table has only that many of its newest directories merged. For any
        other partitioned table, only the partitions present in those directories are rewritten.
        """
        txn = self.begin()
        run_concurrently(
            self.spark,
            *(partial(txn.compact, name, last_folders) for name in self.tables),
        )
        txn.commit()

    def discard_superseded(self) -> None:
        """Vacuum the directories written by this instance that neither the latest nor a future version can reference.

        Snapshots of earlier versions may become unreadable. Directories written by another job or an earlier run
        are never deleted, nor are those of a transaction that can still commit.
        """
        snapshot = self.snapshot()
        latest_version = snapshot.version.number if snapshot.version else 0
        referenced_dirs = _get_referenced_folders(snapshot.state)
        for subdir, write_version in list(self._written_for.items()):
            if write_version <= latest_version and subdir not in referenced_dirs:
                drop_catalog_table(self.spark, f"{self.folder.root}/{subdir}")
                self._files.remove_own_folder(f"{self.folder.root}/{subdir}")
                del self._written_for[subdir]

    def add_folder(
        self, subdir: str, draft: Version, write_fn: Callable[[str], None]
    ) -> None:
        """Call ``write_fn`` to create a new data directory for an uncommitted version."""
        self._files.fill_own_folder(f"{self.folder.root}/{subdir}", write_fn)
        self._written_for[subdir] = draft.number

    def scan(
        self, name: str, subdirs: list[str], layouts: dict[str, dict]
    ) -> DataFrame:
        """Read a table's rows from ``subdirs``, including the version number that wrote each row.

        A directory's layout may specify its number of ``buckets`` and the partitions ``moved`` to a newer directory.
        """
        spec = self.tables[name]
        partition_fields = [StructField(RACE_BLOCK, BIGINT)] if spec.partitioned else []
        schema = StructType(
            [*spec.schema, StructField(WRITE_VERSION_COLUMN, INT), *partition_fields]
        )
        if not subdirs:
            null_cols = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(1).select(*null_cols).limit(0)
        paths = [f"{self.folder.root}/{subdir}" for subdir in subdirs]
        if not spec.partitioned and not spec.bucketed_by:
            return self.spark.read.schema(schema).parquet(*paths)

        def scan_directory(
            path: str, buckets: int | None = None, moved: Sequence[int] = ()
        ) -> DataFrame:
            if buckets:
                # Add a no-op filter: a union of bare Parquet scans runs in columnar mode, which loses the bucketing.
                df = (
                    spec.buckets(buckets)
                    .read(self.spark, path, schema)
                    .filter(f"{WRITE_VERSION_COLUMN} IS NOT NULL")
                )
            else:
                df = self.spark.read.schema(schema).parquet(path)
            return df.filter(~F.col(RACE_BLOCK).isin(moved)) if moved else df

        # Spark discovers partitions and buckets under only one root path at a time.
        dfs = (
            scan_directory(path, **layouts.get(subdir, {}))
            for path, subdir in zip(paths, subdirs)
        )
        return reduce(DataFrame.unionByName, dfs)

    def blocks_in(self, subdir: str) -> set[int]:
        """Return the race block partitions written to one directory of a partitioned table."""
        names = self._files.names(f"{self.folder.root}/{subdir}")
        return {
            int(name.removeprefix(f"{RACE_BLOCK}="))
            for name in names
            if name.startswith(RACE_BLOCK)
        }


class Snapshot:
    """A read-only view of a ``TableSet`` at one version."""

    def __init__(self, tables: TableSet, version: Version | None):
        self._tables = tables
        self.version = version
        self.state = {"added": {}, "withdrawn": {}, "layouts": {}, "notes": {}} | (
            version.details if version else {}
        )

    @property
    def notes(self) -> dict[str, Any]:
        """Commit metadata recorded by writers, such as the last streaming batch."""
        return self.state["notes"]

    def was_written(self, name: str) -> bool:
        return bool(self.state["added"].get(name))

    def is_fragmented(self, name: str) -> bool:
        """Return whether a table has multiple directories, tombstones, or an outdated bucket count."""
        subdirs = self.state["added"].get(name, [])
        target_buckets = self._tables.n_buckets or self.state.get("buckets")
        bucket_counts = {
            self.state["layouts"].get(subdir, {}).get("buckets") for subdir in subdirs
        }
        needs_rebucketing = self._tables.tables[name].bucketed_by and bucket_counts - {
            target_buckets
        }
        return bool(
            len(subdirs) > 1 or self.state["withdrawn"].get(name) or needs_rebucketing
        )

    def ever_added(self, name: str) -> DataFrame:
        """Return a table's rows, including those deleted or superseded since the last compaction."""
        return self._tables.scan(
            name, self.state["added"].get(name, []), self.state["layouts"]
        )

    @property
    def n_folders(self) -> int:
        """The number of data directories in the most fragmented table."""
        return max(map(len, self.state["added"].values()), default=0)

    def read(
        self,
        name: str,
        races: Races | None = None,
        blocks: set[int] | None = None,
        exact: bool = True,
    ) -> DataFrame:
        """Read a table. If ``race_id`` is part of its key, the scan can be pruned to ``races`` or ``blocks``.

        With ``exact=False``, a few other races may pass the filter. This avoids a shuffle if a later join drops them.
        """
        spec = self._tables.tables[name]
        block_bits = _get_block_bits(self.state, name)
        if isinstance(races, list):
            blocks = {race_id >> block_bits for race_id in races}

        def scan_pruned(action: str) -> DataFrame:
            df = self._tables.scan(
                name, self.state[action].get(name, []), self.state["layouts"]
            )
            if spec.partitioned and blocks is not None:
                df = df.filter(F.col(RACE_BLOCK).isin(blocks))
            elif spec.partitioned and isinstance(races, LargeRaceSet):
                df = df.filter(races.covers(RACE_BLOCK, block_bits))
            return (
                df
                if races is None
                else (keep_races if exact else skip_other_races)(df, races)
            )

        df = scan_pruned("added")
        if self.state["withdrawn"].get(name):
            tombstones_df = (
                scan_pruned("withdrawn")
                .groupBy(*spec.key)
                .agg(F.max(WRITE_VERSION_COLUMN).alias("withdrawn_in"))
            )
            df = df.join(tombstones_df, list(spec.key), "left").filter(
                f"{WRITE_VERSION_COLUMN} >= coalesce(withdrawn_in, 0)"
            )
        return df.select(*spec.schema.names)


class Change:
    """A multi-table transaction that commits atomically. Operations on different tables may run concurrently."""

    def __init__(self, tables: TableSet, before: Snapshot):
        self.before = before
        self._tables = tables
        self._draft = tables.folder.draft(after=before.version)
        self._state = deepcopy(before.state)
        self.notes = self._state["notes"]

    def size_buckets(self, name: str, sizing_df: DataFrame) -> None:
        """Derive the bucket count from the size of ``sizing_df``, unless it was configured or set by an earlier write.

        Each partition has one file per bucket, so race blocks grow with the bucket count to limit the number of files.
        """
        if (
            self._tables.n_buckets
            or "buckets" in self._state
            or self.before.was_written(name)
        ):
            return
        n_cores = self._tables.spark.sparkContext.defaultParallelism
        buckets_per_core = max(1, ceil(sizing_df.count() / ROWS_PER_BUCKET / n_cores))
        self._state["buckets"] = buckets_per_core * n_cores
        self._state["block_bits"] = {
            name: RACE_BLOCK_BITS + (buckets_per_core - 1).bit_length()
        }

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows and return them as read back from the written files."""
        subdir = self._write(
            name, "added", rows, self._tables.tables[name].schema.names
        )
        return self._tables.scan(name, [subdir], self._state["layouts"]).drop(
            WRITE_VERSION_COLUMN, RACE_BLOCK
        )

    def withdraw(self, name: str, keys_df: DataFrame) -> None:
        """Delete rows by writing tombstones for ``keys_df``. Rows added in this transaction are not affected."""
        if self.before.was_written(name):
            self._write(name, "withdrawn", keys_df, self._tables.tables[name].key)

    def upsert(self, name: str, rows: DataFrame) -> None:
        """Insert rows, replacing all earlier rows with the same keys. The written files also serve as tombstones."""
        subdir = self._write(
            name, "added", rows, self._tables.tables[name].schema.names
        )
        if self.before.was_written(name):
            self._state["withdrawn"].setdefault(name, []).append(subdir)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as read back from the written files."""
        self._state["added"][name], self._state["withdrawn"][name] = [], []
        return self.append(name, rows)

    def compact(self, name: str, last_folders: int | None) -> None:
        """Compact a single table. See ``TableSet.compact``."""
        subdirs = self._state["added"].get(name, [])
        has_tombstones = self._state["withdrawn"].get(name)
        if last_folders is not None and not has_tombstones:
            self._state["added"][name] = subdirs[:-last_folders]
            self.append(
                name,
                self._tables.scan(
                    name, subdirs[-last_folders:], self.before.state["layouts"]
                ),
            )
        elif last_folders is not None and self._tables.tables[name].partitioned:
            self._rewrite_blocks(
                name, set().union(*map(self._tables.blocks_in, subdirs[-last_folders:]))
            )
        else:
            self.replace(name, self.before.read(name))

    def commit(self, **notes: Any) -> None:
        self.notes.update(notes)
        referenced_dirs = _get_referenced_folders(self._state)
        self._state["layouts"] = {
            subdir: layout
            for subdir, layout in self._state["layouts"].items()
            if subdir in referenced_dirs
        }
        self._tables.folder.publish(self._draft, self._state)

    def _rewrite_blocks(self, name: str, blocks: set[int]) -> None:
        """Rewrite the live rows of the given partitions to a new directory. Other partitions keep their files."""

        def mark_moved_and_check_live(subdir: str) -> bool:
            written_blocks = self._tables.blocks_in(subdir)
            layout = self._state["layouts"].setdefault(subdir, {})
            layout["moved"] = sorted(
                written_blocks & {*blocks, *layout.get("moved", [])}
            )
            return len(layout["moved"]) < len(written_blocks)

        for subdirs_by_table in (self._state["added"], self._state["withdrawn"]):
            subdirs_by_table[name] = list(
                filter(mark_moved_and_check_live, subdirs_by_table[name])
            )
        self.append(name, self.before.read(name, blocks=blocks))

    def _write(
        self, name: str, action: str, rows: DataFrame, columns: Sequence[str]
    ) -> str:
        """Write ``rows`` to a new directory and return its relative path. Fields not in ``columns`` are set to null."""
        spec = self._tables.tables[name]
        subdirs = self._state[action].setdefault(name, [])
        subdir = f"{self._draft.name}/{name}-{action}-{len(subdirs)}"
        rows = rows.withColumns(spec.derived) if spec.derived else rows
        exprs = (
            F.col(column) if column in columns else F.lit(None)
            for column in spec.schema.names
        )
        output_df = rows.select(
            *(
                expr.cast(field.dataType).alias(field.name)
                for expr, field in zip(exprs, spec.schema)
            ),
            F.lit(self._draft.number).alias(WRITE_VERSION_COLUMN),
        )
        if spec.partitioned:
            output_df = output_df.withColumn(
                RACE_BLOCK, F.shiftright("race_id", _get_block_bits(self._state, name))
            )
        if spec.bucketed_by:
            n_cores = self._tables.spark.sparkContext.defaultParallelism
            n_buckets = self._state["buckets"] = (
                self._tables.n_buckets or self._state.setdefault("buckets", n_cores)
            )
            self._tables.add_folder(
                subdir, self._draft, partial(spec.buckets(n_buckets).write, output_df)
            )
            self._state["layouts"][subdir] = {"buckets": n_buckets}
        else:
            self._tables.add_folder(
                subdir,
                self._draft,
                partial(_write_clustered, output_df, partitioned=spec.partitioned),
            )
        subdirs.append(subdir)
        return subdir


def _get_block_bits(state: dict[str, Any], name: str) -> int:
    return state.get("block_bits", {}).get(name, RACE_BLOCK_BITS)


def _get_referenced_folders(state: dict[str, Any]) -> set[str]:
    return {
        subdir
        for action in ("added", "withdrawn")
        for subdirs in state[action].values()
        for subdir in subdirs
    }


def _write_clustered(rows: DataFrame, path: str, partitioned: bool) -> None:
    """Write evenly sized files clustered by race, so that Parquet statistics allow data skipping.

    The rebalance hint coalesces small partitions and splits those skewed by a very large race.
    """
    if partitioned:
        clustered_df = rows.hint("rebalance", RACE_BLOCK).sortWithinPartitions(
            RACE_BLOCK, "race_id"
        )
        clustered_df.write.parquet(path, partitionBy=RACE_BLOCK)
    elif "race_id" in rows.columns:
        rows.hint("rebalance", "race_id").sortWithinPartitions("race_id").write.parquet(
            path
        )
    else:
        rows.hint("rebalance").write.parquet(path)
