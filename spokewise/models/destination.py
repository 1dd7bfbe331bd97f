"""Predict a ride's destination from information available when it starts.

The model ranks the most frequent destinations for each start station. If a station is unseen or has
too few destinations, it falls back to the ride's starting grid cell and then to the whole system.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    lit,
    row_number,
    sort_array,
    struct,
)

from spokewise.functions.columns import explode_rows
from spokewise.functions.geo import grid_cell
from spokewise.models.holdout import DEFAULT_CUTOFF, Assessment, split
from spokewise.primitives.joins import lookup_join
from spokewise.sources.filesystem import join
from spokewise.sources.tables import write_table
from spokewise.sources.workspace import materialize

TOP_K = 5

_CELLS_PER_DEGREE = 100


def _origin_levels() -> dict[str, Column]:
    """Return a ride's origin key at each level, from most to least specific."""
    cell = [
        grid_cell(coord_col, _CELLS_PER_DEGREE)
        for coord_col in ("start_lat", "start_lng")
    ]
    return {"station": col("start_station_id"), "cell": concat_ws(",", *cell)}


@dataclass(frozen=True)
class DestinationModel:
    """The top ``destinations`` for each ``level`` and ``origin``, most frequent first."""

    lists: DataFrame

    @classmethod
    def train(cls, rides: DataFrame) -> "DestinationModel":
        """Rank destinations by ride count, breaking ties by highest overall count, then lowest id."""
        origins = _origin_levels() | {"system": lit("")}
        levels = explode_rows(
            *({"level": lit(level), "origin": level} for level in origins)
        )
        counts = materialize(
            rides.withColumns(origins)
            .groupBy(*origins, "end_station_id")
            .count()
            .select(levels, "end_station_id", "count")
            .groupBy("level", "origin", "end_station_id")
            .agg(F.sum("count").alias("rides"))
        )
        overall_counts = counts.filter(col("level") == "system").select(
            "end_station_id", col("rides").alias("overall")
        )
        rank_window = Window.partitionBy("level", "origin").orderBy(
            desc("rides"), desc("overall"), "end_station_id"
        )
        ranked_destinations = sort_array(
            collect_list(struct("place", "end_station_id"))
        )
        return cls(
            counts.join(overall_counts, "end_station_id")
            .withColumn("place", row_number().over(rank_window))
            .filter(col("place") <= TOP_K)
            .groupBy("level", "origin")
            .agg(ranked_destinations["end_station_id"].alias("destinations"))
        )

    def save(self, path: str) -> None:
        """Save the model to ``path``, overwriting any existing model."""
        write_table(self.lists, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DestinationModel":
        """Load the model from ``path``."""
        return cls(spark.read.parquet(path))

    def commonest(self) -> Column:
        """Return the most frequent destinations system-wide as a scalar subquery."""
        return (
            self.lists.filter(col("level") == "system").select("destinations").scalar()
        )

    def predict(self, rides: DataFrame) -> DataFrame:
        """Add ``predicted_ids``: the top five distinct end stations, most likely first."""
        origins = _origin_levels()
        enriched = rides.withColumns(origins)
        for level in origins:
            lookup = self.lists.filter(col("level") == level).select(
                "origin", "destinations"
            )
            enriched = lookup_join(
                enriched, lookup.toDF(level, f"from_{level}"), [level], "left"
            )
        candidates = [coalesce(f"from_{level}", array()) for level in origins]
        top_ids = F.slice(
            array_distinct(concat(*candidates, self.commonest())), 1, TOP_K
        )
        return enriched.select(*rides.columns, top_ids.alias("predicted_ids"))


def train_and_evaluate(
    rides: DataFrame, output_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> Assessment:
    """Train and save a model, then reload it and evaluate it on the holdout rides.

    A prediction is a hit if it contains the actual end station. The baseline always predicts the
    most frequent destinations system-wide.
    """
    training, holdout = split(rides, cutoff)
    model_path = join(output_dir, "model")
    DestinationModel.train(training).save(model_path)

    model = DestinationModel.load(rides.sparkSession, model_path)
    predictions = write_table(
        model.predict(holdout).select(
            "ride_id", "started_at", "end_station_id", "predicted_ids"
        ),
        join(output_dir, "predictions"),
    )

    def hit_rate(prediction_col: str) -> Column:
        return avg(array_contains(prediction_col, col("end_station_id")).cast("int"))

    metrics = predictions.withColumn("commonest", model.commonest()).agg(
        count("*").alias("held_out_rides"),
        hit_rate("predicted_ids").alias("hit_rate"),
        hit_rate("commonest").alias("baseline_hit_rate"),
    )
    return Assessment(predictions, metrics.first().asDict()).report(output_dir)
