"""A persisted daily station summary, updated incrementally from batches of corrections.

Counts and sums can be retracted, so each batch appends only its deltas: its winning updates
minus the exported rows or previously applied updates that they supersede.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct, to_date
from pyspark.sql.types import DateType, LongType, StringType

from spokewise.operators.cleaning import DEFAULT_RULES, CleaningRules
from spokewise.operators.features import to_rides
from spokewise.operators.versions import corrected, latest_updates, message_order
from spokewise.primitives.joins import lookup_join
from spokewise.sources.change_log import ChangeLog
from spokewise.sources.filesystem import join
from spokewise.sources.schemas import TRIP_COLUMNS, TRIP_UPDATES, build_schema
from spokewise.sources.workspace import materialize_and_measure, temporary_tables

_TOTAL_COLUMNS = ("total_rides", "total_seconds")
_STATION_DAY_SCHEMA = build_schema(
    start_date=DateType(),
    start_station_id=StringType(),
    **dict.fromkeys(_TOTAL_COLUMNS, LongType())
)


def _sum_deltas(differences: DataFrame) -> DataFrame:
    """Sum deltas by date and station, dropping groups whose totals are all zero."""
    return (
        differences.groupBy("start_date", "start_station_id")
        .agg(*(F.sum(name).alias(name) for name in _TOTAL_COLUMNS))
        .filter((col("total_rides") != 0) | (col("total_seconds") != 0))
    )


@dataclass(frozen=True)
class StationSummary:
    """Clean ride count and total duration of the exported ``trips``, per date and start station."""

    trips: DataFrame
    folder: str
    rules: CleaningRules = DEFAULT_RULES

    def create(self) -> None:
        """Write the summary of the export, preserving previously applied corrections."""
        winners = self._winners.unresolved()
        with temporary_tables(self.trips.sparkSession):
            contributions = self._counted(corrected(self.trips, winners))
            self._commit(contributions, self.read(), winners=winners.limit(0))

    def read(self) -> DataFrame:
        """Return the current summary."""
        return self._days.read(before=self._winners.next_number())

    def refresh(self, updates: DataFrame) -> int:
        """Apply a batch of updates and return the number of rides changed.

        The export's ride ids are scanned only if the batch corrects a ride for the first time.
        """
        if self._winners.next_number() == 0:
            self.create()
        with temporary_tables(self.trips.sparkSession):
            updated_ids = updates.select("ride_id").distinct()
            history = lookup_join(
                self._winners.unresolved(), updated_ids, ["ride_id"], "left_semi"
            )
            last_applied = latest_updates(history).select(
                "ride_id",
                message_order().alias("applied"),
                struct(*TRIP_COLUMNS).alias("old"),
            )
            is_first_update = isnull("applied")
            new_updates, metrics = materialize_and_measure(
                latest_updates(updates)
                .join(last_applied, "ride_id", "left")
                .filter(is_first_update | (message_order() > col("applied"))),
                rides=count("*"),
                firsts=count_if(is_first_update),
            )
            superseded = new_updates.filter(~is_first_update).select("old.*")
            if metrics["firsts"]:
                first_update_ids = new_updates.filter(is_first_update).select("ride_id")
                exported = lookup_join(
                    self.trips, first_update_ids, ["ride_id"], "left_semi"
                )
                superseded = superseded.union(exported.select(*TRIP_COLUMNS))
            if metrics["rides"]:
                self._commit(
                    self._counted(new_updates),
                    self._counted(superseded),
                    winners=new_updates,
                )
        return metrics["rides"]

    @property
    def _days(self) -> ChangeLog:
        path = join(self.folder, "station_days")
        return ChangeLog(
            self.trips.sparkSession, path, _STATION_DAY_SCHEMA, _sum_deltas
        )

    @property
    def _winners(self) -> ChangeLog:
        path = join(self.folder, "winning_updates")
        return ChangeLog(self.trips.sparkSession, path, TRIP_UPDATES, latest_updates)

    def _counted(self, trips: DataFrame) -> DataFrame:
        """Return each clean trip's contribution to the summary."""
        columns = to_date("started_at"), "start_station_id", lit(1), "duration_seconds"
        return (
            to_rides(trips, self.rules)
            .select(*columns)
            .toDF(*_STATION_DAY_SCHEMA.names)
        )

    def _commit(self, added: DataFrame, removed: DataFrame, winners: DataFrame) -> None:
        """Append deltas, then commit by writing ``winners``; reruns replace uncommitted deltas."""
        batch_id = self._winners.next_number()
        retractions = removed.withColumns({name: -col(name) for name in _TOTAL_COLUMNS})
        self._days.append(_sum_deltas(added.unionByName(retractions)), batch_id)
        self._winners.append(winners, batch_id)
