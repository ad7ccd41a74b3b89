"""Crash-safe Parquet tables updated in atomic batches.

Each batch is written to its own folder and is committed once Spark writes its `_SUCCESS` marker.
Committed batches are immutable, so readers never see a partial batch and replays are idempotent.
Concurrent writers to the same table are not supported.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recenso.operators.grouping import latest_per_key
from recenso.operators.joins import join_lookup, broadcast_if_small
from recenso.sources.files import escape_glob, glob_paths

TOMBSTONE_COLUMN = "_removed"
# Maximum number of groups to push down as a Parquet scan filter. Above this, only the join filters the rows.
MAX_FILTER_GROUPS = 1000


class Batch(NamedTuple):
    number: int
    is_snapshot: bool
    path: str

    @classmethod
    def in_folder(cls, path: str) -> "Batch":
        kind, _, number = path.rpartition("/")[2].partition("-")
        return cls(int(number), kind == "snapshot", path)


class AppendTable:
    """An append-only table."""

    def __init__(self, spark: SparkSession, folder: str, name: str, schema: str):
        self.spark = spark
        self.path = f"{folder}/{name}"
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names

    def batches(self) -> list[Batch]:
        """Return the committed batches, oldest first."""
        folders = [
            marker.rpartition("/")[0]
            for marker in glob_paths(self.spark, self.path, "*/_SUCCESS")
        ]
        return sorted(map(Batch.in_folder, folders))

    def append(
        self, rows: DataFrame, number: int | None = None, is_snapshot: bool = False
    ) -> DataFrame:
        """Write `rows` as batch `number` (default: the next) unless already committed, and return the stored batch."""
        committed = {batch.number: batch for batch in self.batches()}
        number = max(committed, default=-1) + 1 if number is None else number
        if number not in committed:
            path = f"{self.path}/{'snapshot' if is_snapshot else 'batch'}-{number:08d}"
            writer = rows.selectExpr(*self.columns).write.mode("overwrite")
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            ).parquet(path)
            committed[number] = Batch(number, is_snapshot, path)
        return self.read([committed[number]])

    def read(self, batches: Sequence[Batch] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batches = self.batches() if batches is None else batches
        return self.spark.read.schema(self.schema).parquet(
            *(escape_glob(batch.path) for batch in batches)
        )


class KeyedTable:
    """A merge-on-read table with one row per key, supporting upserts and deletes.

    A merge writes only the changed rows, which readers apply on top of the latest snapshot. After
    `snapshot_every` batches, the merge compacts them into a new snapshot that supersedes earlier folders.
    Rows are sorted by `cluster_by` so that reads of a few groups can skip the remaining data. The
    `cluster_by` values of a given key must never change.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: str,
        key: Sequence[str],
        cluster_by: Sequence[str] = (),
        snapshot_every: int = 16,
    ):
        self.key = list(key)
        self._cluster_by = list(cluster_by)
        self._snapshot_every = snapshot_every
        self._log = AppendTable(
            spark, folder, name, f"{schema}, {TOMBSTONE_COLUMN} boolean, _batch bigint"
        )
        self.path = self._log.path
        self.columns = self._log.columns[:-2]

    def exists(self) -> bool:
        return bool(self._log.batches())

    def read(
        self, as_of: int | None = None, groups: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of batch `as_of` (default: the latest), optionally filtered to the distinct `groups`."""
        batches = self._live(
            [
                batch
                for batch in self._log.batches()
                if as_of is None or batch.number <= as_of
            ]
        )
        snapshot = self._log.read(batches[:1])
        changes = self._log.read(batches[1:])
        if groups is not None:
            prefilter = _build_group_prefilter(groups)
            group_keys = broadcast_if_small(groups)
            snapshot = join_lookup(
                snapshot.filter(prefilter), group_keys, groups.columns, "left_semi"
            )
            changes = join_lookup(
                changes.filter(prefilter), group_keys, groups.columns, "left_semi"
            )
        return self._overlay(snapshot, changes if batches[1:] else None).selectExpr(
            *self.columns
        )

    def merge(self, changes: DataFrame, number: int | None = None) -> DataFrame:
        """Upsert `changes`, which must have one row per key, and return those rows as stored.

        A row whose optional `TOMBSTONE_COLUMN` is true deletes its key and is not returned.
        """
        batches = self._log.batches()
        number = (
            (batches[-1].number + 1 if batches else 0) if number is None else number
        )
        live_batches = self._live(batches)
        tombstone_expr = (
            TOMBSTONE_COLUMN
            if TOMBSTONE_COLUMN in changes.columns
            else f"false AS {TOMBSTONE_COLUMN}"
        )
        rows = changes.selectExpr(*self.columns, tombstone_expr, f"{number}L AS _batch")
        should_compact = len(live_batches) >= self._snapshot_every
        if should_compact:
            rows = self._overlay(
                self._log.read(live_batches[:1]),
                rows.unionByName(self._log.read(live_batches[1:])),
            )
        if self._cluster_by:
            sort_keys = dict.fromkeys([*self._cluster_by, *self.key])
            rows = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        stored = self._log.append(
            rows, number, is_snapshot=should_compact or not live_batches
        )
        return stored.filter(
            f"_batch = {number} AND NOT {TOMBSTONE_COLUMN}"
        ).selectExpr(*self.columns)

    def replace_groups(self, groups: DataFrame, rows: DataFrame) -> DataFrame:
        """Overwrite the distinct `groups` with `rows`. The group columns must be part of the key."""
        existing_keys = self.read(groups=groups).selectExpr(*self.key)
        candidates = rows.selectExpr("*", "true AS _kept").unionByName(
            existing_keys.selectExpr("*", "false AS _kept"), allowMissingColumns=True
        )
        return self.merge(
            latest_per_key(candidates, self.key, ["_kept"]).selectExpr(
                "*", f"NOT _kept AS {TOMBSTONE_COLUMN}"
            )
        )

    @staticmethod
    def _live(batches: Sequence[Batch]) -> Sequence[Batch]:
        """Return the latest snapshot and all subsequent batches."""
        return batches[
            max(
                (index for index, batch in enumerate(batches) if batch.is_snapshot),
                default=0,
            ) :
        ]

    def _overlay(self, snapshot: DataFrame, changes: DataFrame | None) -> DataFrame:
        if changes is not None:
            unchanged = join_lookup(
                snapshot, changes.selectExpr(*self.key), self.key, "left_anti"
            )
            snapshot = unchanged.unionByName(
                latest_per_key(changes, self.key, ["_batch"])
            )
        return snapshot.filter(f"NOT {TOMBSTONE_COLUMN}")


def _build_group_prefilter(groups: DataFrame) -> Column:
    """Build a pushdown predicate that matches every row of `groups`, and possibly other rows."""
    group_rows = groups.take(MAX_FILTER_GROUPS + 1)
    predicate = F.lit(True)
    for column in groups.columns if len(group_rows) <= MAX_FILTER_GROUPS else ():
        values = {row[column] for row in group_rows}
        if None not in values:
            predicate &= F.col(column).isin(sorted(values))
    return predicate
