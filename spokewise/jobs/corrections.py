"""Trip storage with upserts for late and corrected rides, exposing current state and full history.

Updates are idempotent, and the result does not depend on their order or batching.
Applying a batch reads and writes only that batch.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from spokewise.operators import versions
from spokewise.sources.change_log import ChangeLog
from spokewise.sources.filesystem import join
from spokewise.sources.schemas import TRIP_COLUMNS, TRIP_UPDATES, TRIPS
from spokewise.sources.tables import read_table, write_table


@dataclass(frozen=True)
class TripStore:
    """Stores the exported ``trips``, their ``corrections`` and a ``quarantine`` in one folder."""

    spark: SparkSession
    folder: str

    @property
    def corrections(self) -> ChangeLog:
        """Change log with one update per ride and arrival time."""
        path = join(self.folder, "corrections")
        return ChangeLog(self.spark, path, TRIP_UPDATES, versions.effective_updates)

    @property
    def quarantine(self) -> ChangeLog:
        """Change log of deduplicated updates with a null ``ride_id``."""
        path = join(self.folder, "quarantine")
        return ChangeLog(
            self.spark, path, TRIP_UPDATES, lambda updates: updates.distinct()
        )

    def create(self, trips: DataFrame) -> None:
        """Overwrite the base export. Existing corrections still apply to the new one."""
        write_table(trips.select(*TRIP_COLUMNS), join(self.folder, "trips"))

    def apply(self, updates: DataFrame) -> None:
        """Ingest a batch of updates, quarantining those with a null ``ride_id``."""
        self.quarantine.append(updates.filter(isnull("ride_id")))
        self.corrections.append(versions.effective_updates(updates))

    def current(self) -> DataFrame:
        """Return the current state of all trips, uncleaned, with ``update_id`` on updated rows."""
        return versions.corrected(self._export(), self.corrections.unresolved())

    def history(self) -> DataFrame:
        """Return all ride versions with validity periods; the export must have one row per ride."""
        corrections = self.corrections
        return versions.history(
            self._export(), corrections.read(), corrections.unresolved()
        )

    def _export(self) -> DataFrame:
        return read_table(self.spark, join(self.folder, "trips"), TRIPS)
