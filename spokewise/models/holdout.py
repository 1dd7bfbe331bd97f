"""Time-based train/holdout splitting and evaluation reporting."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spokewise.errors import EmptyInputError
from spokewise.functions.clock import midnight
from spokewise.sources import filesystem

logger = logging.getLogger(__name__)

DEFAULT_CUTOFF = date(2024, 11, 1)


@dataclass(frozen=True)
class Assessment:
    """A model's saved predictions and evaluation metrics for the holdout period."""

    predictions: DataFrame
    metrics: dict[str, float | None]

    def report(self, output_dir: str) -> "Assessment":
        """Log the metrics and keep them as ``metrics.json`` in ``output_dir``."""
        path = filesystem.join(output_dir, "metrics.json")
        filesystem.write_note(self.predictions.sparkSession, path, self.metrics)
        logger.info("Held-out metrics %s are in %s", self.metrics, path)
        return self


def split(rides: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split rides by start time into training and holdout sets.

    Raises ``EmptyInputError`` if no rides start before the cutoff.
    """
    is_before_cutoff = col("started_at") < midnight(cutoff)
    training = rides.filter(is_before_cutoff)
    if training.isEmpty():
        raise EmptyInputError(f"There are no rides before {cutoff} to train on")
    return training, rides.filter(~is_before_cutoff)
