"""A plain Parquet result table that supports upserts, for clusters without a table format."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from cohortlens.sources import schemas, storage

_SNAPSHOT, _CHANGES = "snapshot", "changes"


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table with one row per non-null key.

    An upsert writes only the incoming rows to ``version=<n>``, then writes a commit marker that
    makes them visible. An interrupted upsert is therefore never read and is safe to retry. Changes
    are periodically compacted into a full snapshot to keep reads fast. Versions before the latest
    snapshot are no longer read and are left to the storage retention policy. Commit markers are
    stored in one folder per snapshot, and a hint file points to the latest snapshot, so listing
    cost does not grow with the table's history.
    """

    spark: SparkSession
    folder: str
    schema: schemas.Schema
    key: Sequence[str]
    changes_per_snapshot: int = 16

    def _marker_folder(self, snapshot_version: int | None) -> str:
        name = "first" if snapshot_version is None else f"after-{snapshot_version}"
        return storage.join(self.folder, "_commits", name)

    @property
    def _hint_path(self) -> str:
        return storage.join(self.folder, "_commits", "last-snapshot")

    def _commits_after(self, snapshot_version: int | None) -> Iterator[tuple[int, str]]:
        """Yield ``(version, kind)`` in commit order. A snapshot marker is the last in its folder."""
        while True:
            names = storage.list_names(
                self.spark, self._marker_folder(snapshot_version)
            )
            commits = sorted(
                (int(ver), kind) for ver, kind in (name.split(".") for name in names)
            )
            yield from commits
            if not commits or commits[-1][1] != _SNAPSHOT:
                return
            snapshot_version = commits[-1][0]

    def _path(self, version: int) -> str:
        return storage.join(self.folder, f"version={version}")

    def _rows(self, versions: Sequence[int]) -> DataFrame:
        reader = self.spark.read.schema(
            schemas.ddl({**self.schema, "version": "bigint"})
        )
        return reader.option("basePath", str(self.folder)).parquet(
            *map(self._path, versions)
        )

    def _without(self, df: DataFrame, updates: DataFrame) -> DataFrame:
        return df.join(updates, list(self.key), "left_anti")

    def _newest(self, df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("version"))
        )
        return df.withColumn("_age", row_number).filter(col("_age") == 1).drop("_age")

    def versions(self) -> list[int]:
        """Return all committed versions, oldest first."""
        return [version for version, _ in self._commits_after(None)]

    def _live_versions(self) -> list[int]:
        """Return the latest snapshot version and the versions committed after it.

        A stale or missing hint file slows the lookup but does not affect the result.
        """
        has_hint = storage.exists(self.spark, self._hint_path)
        hint = storage.read_text(self.spark, self._hint_path) if has_hint else ""
        live_versions = [int(hint)] if hint else []
        for version, kind in self._commits_after(
            live_versions[0] if live_versions else None
        ):
            live_versions = (
                [version] if kind == _SNAPSHOT else [*live_versions, version]
            )
        return live_versions

    def latest(self) -> int | None:
        """Return the latest committed version, or ``None`` if there are no commits."""
        return max(self._live_versions(), default=None)

    def written_by(self, version: int) -> DataFrame:
        """Return the rows upserted by a committed version, or the full table for a snapshot."""
        return self._rows([version]).select(*self.schema)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the table as of its latest committed version, optionally filtered to ``keys``.

        ``keys`` contains some or all of the key columns. Rows are filtered before deduplication,
        which takes one scan and at most one shuffle of the table.
        """
        live_versions = self._live_versions()
        if not live_versions:
            return schemas.empty_table(self.spark, self.schema)
        if keys is not None:
            df = self._rows(live_versions).join(keys, keys.columns, "left_semi")
            return (df if len(live_versions) == 1 else self._newest(df)).select(
                *self.schema
            )
        snapshot = self._rows(live_versions[:1])
        if len(live_versions) == 1:
            return snapshot.select(*self.schema)
        changes = self._rows(live_versions[1:])
        unchanged = self._without(snapshot, changes)
        return self._newest(changes).unionByName(unchanged).select(*self.schema)

    def upsert(self, df: DataFrame, version: int) -> None:
        """Insert or replace rows by key. This is a no-op if ``version`` is already committed."""
        live_versions = self._live_versions()
        if live_versions and version <= live_versions[-1]:
            if version in live_versions or version in self.versions():
                return
            raise ValueError(
                f"version {version} is older than the table's version {live_versions[-1]}"
            )
        df = schemas.conform_to_schema(df, self.schema, "the rows to upsert")
        kind = (
            _CHANGES
            if 0 < len(live_versions) <= self.changes_per_snapshot
            else _SNAPSHOT
        )
        if live_versions and kind == _SNAPSHOT:
            df = storage.materialize(df)
            df = df.unionByName(self._without(self.read(), df))
        storage.write_parquet(df, self._path(version))
        marker_dir = self._marker_folder(live_versions[0] if live_versions else None)
        storage.write_text(self.spark, storage.join(marker_dir, f"{version}.{kind}"))
        if kind == _SNAPSHOT:
            storage.write_text(self.spark, self._hint_path, str(version))

    def upsert_next(self, df: DataFrame) -> None:
        """Upsert as the next version. Use only for rows that are safe to write twice."""
        latest_version = self.latest()
        self.upsert(df, 0 if latest_version is None else latest_version + 1)
