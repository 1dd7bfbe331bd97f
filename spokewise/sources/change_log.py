"""An append-only, merge-on-read table whose write cost is proportional to the size of a change.

Each change is written to its own Parquet directory, and readers merge the changes into the current
rows. Data is never read and rewritten in place, so an interrupted job cannot lose it. A directory
becomes visible once it has a commit marker. Periodic snapshots of the merged rows bound the read
cost; directories older than the latest snapshot are no longer read.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokewise.sources import filesystem
from spokewise.sources.tables import write_table

_COMMIT_MARKER = "_complete.json"


@dataclass(frozen=True)
class ChangeLog:
    """A merge-on-read table at ``path``. Concurrent writers are not supported.

    ``resolve`` merges rows while preserving ``schema``. It must return the same result whether or
    not some rows were already merged, for example by taking the latest row per key or a sum.
    """

    spark: SparkSession
    path: str
    schema: StructType
    resolve: Callable[[DataFrame], DataFrame]
    changes_per_snapshot: int = 100

    def next_number(self) -> int:
        """Return the version number that follows the last committed change."""
        return max(self._numbers("change"), default=-1) + 1

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Commit a change as the given or next version; repeating the last version overwrites it."""
        version = self.next_number() if version is None else version
        if version - self._snapshot_before(version) >= self.changes_per_snapshot:
            self._store(self.read(before=version), "snapshot", version)
        self._store(df, "change", version)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or those prior to version ``before``. A new table is empty."""
        return self.resolve(self.unresolved(before)).select(*self.schema.names)

    def unresolved(self, before: int | None = None) -> DataFrame:
        """Return the unmerged input of :meth:`read`, for callers that only need some keys."""
        before = self.next_number() if before is None else before
        base_version = self._snapshot_before(before)
        paths = [self._folder("snapshot", base_version)] if base_version else []
        versions = [
            version
            for version in self._numbers("change")
            if base_version <= version < before
        ]
        paths += [self._folder("change", version) for version in versions]
        return self.spark.read.schema(self.schema).parquet(
            *map(filesystem.literal, paths)
        )

    def _snapshot_before(self, version: int) -> int:
        """Return the latest snapshot version at or before ``version``, or 0 if there is none.

        A snapshot takes the version of the first change it does not include.
        """
        return max(
            (snapshot for snapshot in self._numbers("snapshot") if snapshot <= version),
            default=0,
        )

    def _folder(self, kind: str, version: int) -> str:
        return filesystem.join(self.path, f"{kind}-{version}")

    def _numbers(self, kind: str) -> list[int]:
        markers = filesystem.glob_paths(
            self.spark, self.path, f"{kind}-*/{_COMMIT_MARKER}"
        )
        return [
            int(marker.split("/")[-2].removeprefix(f"{kind}-")) for marker in markers
        ]

    def _store(self, df: DataFrame, kind: str, version: int) -> None:
        version_dir = self._folder(kind, version)
        write_table(df.to(self.schema.toNullable()), version_dir)
        filesystem.write_note(
            self.spark, filesystem.join(version_dir, _COMMIT_MARKER), {}
        )
