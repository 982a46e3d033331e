"""Metrics that Spark observes during a write, avoiding a second scan of the data."""

from __future__ import annotations

import logging
from collections.abc import Callable
from threading import Thread

from pyspark.sql import Column, DataFrame, Observation

PATIENCE_SECONDS = 60

logger = logging.getLogger(__name__)


class WriteMetrics:
    """Named numeric aggregates for one write. After ``finish``, ``figures`` holds their values, with 0 for null."""

    def __init__(self, **aggregates: Column):
        self.figures: dict[str, int] = {}
        self._aggregates = [
            aggregate.alias(name) for name, aggregate in aggregates.items()
        ]
        self._observation = Observation()

    def watch(self, rows: DataFrame) -> DataFrame:
        """Attach the observation to ``rows`` and return the DataFrame to write.

        Do not shuffle after this step: retried tasks are counted exactly once only in a job's final stage.
        """
        return (
            rows.observe(self._observation, *self._aggregates)
            if self._aggregates
            else rows
        )

    def finish(self, read_output: Callable[[], DataFrame]) -> None:
        """Collect the metrics of the completed write.

        Spark reports them through its listener bus, which drops events when overloaded. On timeout, they are
        recomputed from ``read_output()`` instead, so a job never blocks indefinitely.
        """
        if not self._aggregates:
            return
        observed = {}
        collector_thread = Thread(
            target=lambda: observed.update(self._observation.get), daemon=True
        )
        collector_thread.start()
        collector_thread.join(PATIENCE_SECONDS)
        if not observed:
            logger.warning(
                "Spark did not report the figures of a write, so its rows are read again"
            )
        values = observed or read_output().agg(*self._aggregates).first().asDict()
        self.figures = {name: value or 0 for name, value in values.items()}
