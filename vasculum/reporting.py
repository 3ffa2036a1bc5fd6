"""Job metrics, collected with Spark observations and written to the ``vasculum`` logger."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger("vasculum")


class MetricsCollector:
    """Collects aggregates at chosen points of a plan, without a second pass over the data."""

    def __init__(self) -> None:
        self._points: list[tuple[Observation, list[str]]] = []

    def measure(self, df: DataFrame, /, **aggregates: Column) -> DataFrame:
        """Return ``df`` with an observation that computes the aggregates during the first action."""
        observation = Observation()
        self._points.append((observation, list(aggregates)))
        return df.observe(
            observation,
            *(agg_expr.alias(name) for name, agg_expr in aggregates.items()),
        )

    def count(self, df: DataFrame, name: str) -> DataFrame:
        """Return ``df`` with an observation that records its row count as ``name``."""
        return self.measure(df, **{name: F.count("*")})

    def figures(self) -> dict[str, object]:
        """Return the observed metrics. Call this only after an action has run on the observed DataFrames.

        A metric is None when Spark skipped its part of the plan, for example when the other side of
        a join is empty.
        """
        metrics: dict[str, object] = {}
        for observation, names in self._points:
            try:
                metrics.update(observation.get)
            except Py4JJavaError:
                metrics.update(dict.fromkeys(names))
        return metrics

    def report(self, job: str) -> dict[str, object]:
        """Log the metrics under the job name and return them."""
        metrics = self.figures()
        report(job, **metrics)
        return metrics


def report(job: str, **figures: object) -> None:
    """Log metrics on one line. Log handlers can read the raw values from ``record.figures``."""
    line = ", ".join(f"{name}={value}" for name, value in figures.items())
    log.info("%s: %s", job, line, extra={"job": job, "figures": figures})
