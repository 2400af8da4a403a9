"""Run all plans concurrently against one data directory and expose their results to the tests."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from paystrata.plans.catalog import discover_plans

PLANS = discover_plans()


class PlanRuns:
    """Run each plan in its own SparkSession with the given settings. Query planning dominates the runtime."""

    def __init__(self, spark: SparkSession, folder: str, settings: Mapping[str, str]):
        self.folder = folder
        self._spark, self._settings = spark, settings
        self._pool = ThreadPoolExecutor(max_workers=4)
        self._runs = {name: self._pool.submit(self._run, name) for name in PLANS}

    def __getitem__(self, name: str) -> DataFrame:
        """Return a plan's result, running it in the calling thread if it is still queued."""
        return (
            self._run(name) if self._runs[name].cancel() else self._runs[name].result()
        )

    def close(self) -> None:
        self._pool.shutdown(cancel_futures=True)

    def _run(self, name: str) -> DataFrame:
        session = self._spark.newSession()
        for key, value in self._settings.items():
            session.conf.set(key, value)
        return PLANS[name](session, self.folder)
