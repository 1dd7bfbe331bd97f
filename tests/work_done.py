"""Collect scan and shuffle row counts for all tables written by a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


def _iter_plan_operators(node) -> Iterator:
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _iter_plan_operators(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _iter_plan_operators(node.plan())
    else:
        yield node
        for index in range(node.children().size()):
            yield from _iter_plan_operators(node.children().apply(index))


@dataclass
class ExecutionMetrics:
    """Row counts for file scans (including intermediate tables) and shuffle writes."""

    rows_read: int = 0
    rows_shuffled: int = 0

    def add(self, df: DataFrame) -> None:
        """Execute the plan for ``df`` and accumulate its scan and shuffle row counts."""
        execution = df._jdf.queryExecution()
        execution.toRdd().count()
        for node in _iter_plan_operators(execution.executedPlan()):
            if node.nodeName().startswith("Scan parquet"):
                self.rows_read += node.metrics().apply("numOutputRows").value()
            elif node.nodeName() == "Exchange":
                self.rows_shuffled += (
                    node.metrics().apply("shuffleRecordsWritten").value()
                )


@contextmanager
def work_done() -> Iterator[ExecutionMetrics]:
    """Collect execution metrics for the Parquet writes inside the ``with`` block."""
    metrics = ExecutionMetrics()
    original_write = DataFrameWriter.parquet

    def measure_and_write(writer: DataFrameWriter, path: str) -> None:
        metrics.add(writer._df)
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", measure_and_write)
        yield metrics
