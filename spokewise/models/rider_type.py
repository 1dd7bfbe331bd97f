"""Classify riders as casual or member by logistic regression on trip, time and station features."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit, log, pmod, rint, tanh, xxhash64

from spokewise.errors import ConvergenceError, InputError
from spokewise.models import predictors
from spokewise.models.holdout import DEFAULT_CUTOFF, Assessment, split
from spokewise.primitives.joins import lookup_join
from spokewise.sources.filesystem import join
from spokewise.sources.tables import write_table
from spokewise.sources.workspace import materialize_and_measure

# Prior weight, in rides, for smoothing a station's casual share towards the system-wide share.
_PRIOR_RIDES = 20
# Log of a typical pace in seconds per km.
_TYPICAL_LOG_PACE = 6
_MAX_ITERATIONS = 1000


def _with_label(rides: DataFrame) -> DataFrame:
    valid_rides = rides.filter(col("member_casual").isin("member", "casual"))
    return valid_rides.withColumn(
        "label", (col("member_casual") == "casual").cast("double")
    )


def _with_features(rides: DataFrame) -> DataFrame:
    """Add feature columns. Requires the station's ``casual_excess`` and ride count (``seen``)."""
    log_seconds = log("duration_seconds")
    return predictors.with_model_features(rides).withColumns(
        {
            "log_seconds": log_seconds,
            "slowness": tanh(log_seconds - col("log_distance") - _TYPICAL_LOG_PACE),
            "casual_lean": col("casual_excess") / (col("seen") + _PRIOR_RIDES),
        }
    )


def _predictors() -> list[Column]:
    return [
        *predictors.route_and_bike_features(),
        *predictors.start_time_features(harmonics=3),
        *map(col, ["log_seconds", "slowness", "casual_lean"]),
    ]


@dataclass(frozen=True)
class RiderTypeModel:
    """A classifier and each start station's casual rides in excess of the system-wide share."""

    classifier: LogisticRegressionModel
    stations: DataFrame

    @classmethod
    def train(cls, rides: DataFrame, max_examples: int = 5_000_000) -> "RiderTypeModel":
        """Fit the model to the rides whose type is exactly ``member`` or ``casual``.

        Station statistics use all of these rides. The classifier has few coefficients, so larger
        inputs are sampled by hash to about ``max_examples`` rows before fitting it to convergence.
        """
        labelled = _with_label(rides)
        counts, system_stats = materialize_and_measure(
            labelled.groupBy("start_station_id").agg(
                F.sum("label").alias("casual"), count("*").alias("seen")
            ),
            share=F.sum("casual") / F.sum("seen"),
            rides=F.sum("seen"),
        )
        if system_stats["share"] in (None, 0, 1):
            raise InputError("Training needs rides of both members and casual riders")
        casual_share = lit(system_stats["share"])
        excess = col("casual") - col("seen") * casual_share
        station_stats = counts.select(
            "start_station_id", excess.alias("casual_excess"), "seen"
        )
        # Leave-one-out encoding: exclude each ride from its station's stats to avoid target leakage.
        enriched = lookup_join(
            labelled, station_stats, ["start_station_id"]
        ).withColumns(
            {
                "casual_excess": col("casual_excess") - (col("label") - casual_share),
                "seen": col("seen") - 1,
            }
        )
        is_sampled = (
            pmod(xxhash64("ride_id", "started_at"), system_stats["rides"])
            < max_examples
        )
        examples = predictors.build_training_set(
            _with_features(enriched.filter(is_sampled)), _predictors()
        )
        regression = LogisticRegression(
            regParam=1e-3, tol=1e-5, maxIter=_MAX_ITERATIONS
        )
        classifier = regression.fit(examples)
        if classifier.summary.totalIterations >= _MAX_ITERATIONS:
            raise ConvergenceError(
                f"The classifier did not converge in {_MAX_ITERATIONS} steps"
            )
        return cls(classifier, station_stats)

    def save(self, path: str) -> None:
        """Save the model to ``path``, overwriting any existing model."""
        self.classifier.write().overwrite().save(join(path, "classifier"))
        write_table(self.stations, join(path, "stations"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiderTypeModel":
        """Load the model from ``path``."""
        classifier = LogisticRegressionModel.load(join(path, "classifier"))
        return cls(classifier, spark.read.parquet(join(path, "stations")))

    def predict(self, rides: DataFrame) -> DataFrame:
        """Add ``casual_probability``. Unseen stations default to the system-wide casual share."""
        enriched = lookup_join(rides, self.stations, ["start_station_id"], "left")
        probability = 1 / (
            1 + exp(-predictors.linear_score(self.classifier, _predictors()))
        )
        return _with_features(enriched).select(
            *rides.columns, probability.alias("casual_probability")
        )


def _area_under_roc(predictions: DataFrame) -> float | None:
    """Compute the area under the ROC curve, with probabilities rounded to four decimal places."""
    if predictions.isEmpty():
        return None
    score = rint(col("casual_probability") * 10_000).alias("score")
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", weightCol="count", numBins=0
    )
    return evaluator.evaluate(_with_label(predictions).groupBy(score, "label").count())


def train_and_assess(
    rides: DataFrame, output_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> Assessment:
    """Train and save a model, then reload it and evaluate it on the labelled holdout rides."""
    training, holdout = split(_with_label(rides), cutoff)
    model_path = join(output_dir, "model")
    RiderTypeModel.train(training).save(model_path)

    scored = RiderTypeModel.load(rides.sparkSession, model_path).predict(holdout)
    predictions = write_table(
        scored.select("ride_id", "started_at", "member_casual", "casual_probability"),
        join(output_dir, "predictions"),
    )
    metrics = {
        "held_out_rides": predictions.count(),
        "area_under_roc": _area_under_roc(predictions),
    }
    return Assessment(predictions, metrics).report(output_dir)
