"""Plan discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from paystrata.plans import (
    bronze,
    gold,
    ingestion,
    merges,
    models,
    pipelines,
    quality,
    silver,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return the plan modules' public functions with a ``(spark, data_dir)`` signature, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            bronze,
            silver,
            merges,
            quality,
            gold,
            pipelines,
            streams,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
