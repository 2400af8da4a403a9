"""End-to-end pipelines.

Each step resumes from the progress recorded in the stored tables, so runs are idempotent: rerunning
completes an interrupted run, and a run with no new data leaves every layer unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from paystrata.bronze.ingest import BronzeLoader
from paystrata.gold.payments import category_metrics
from paystrata.gold.revenue import DailyRevenueTable
from paystrata.operators.layout import cluster_by_range
from paystrata.quality.gate import CriticalRuleMissed, logging_halts
from paystrata.silver.job import (
    ORDER_LINES,
    PAYMENTS,
    PRODUCTS,
    Entity,
    RunRecord,
    SilverJob,
)
from paystrata.sources.landing import LandingZone
from paystrata.storage.lakehouse import Lakehouse
from paystrata.storage.table import ProgressMarker

CATEGORY_METRICS = "category_metrics"
DAILY_REVENUE = "daily_revenue"


def build_category_table(lake: Lakehouse, entity: str = PAYMENTS.name) -> DataFrame:
    """Overwrite the gold category table, clustered by category, unless it is already up to date with silver."""
    silver = lake.silver(entity)
    gold = lake.gold(CATEGORY_METRICS)
    version = silver.version()
    metrics = cluster_by_range(category_metrics(silver.read(version)), ["category"])
    gold.overwrite(metrics, mark=ProgressMarker(silver.path, version.number))
    return gold.read()


def build_daily_revenue(lake: Lakehouse, entity: str = ORDER_LINES.name) -> DataFrame:
    """Refresh the gold daily revenue table, partitioned by order date, from silver order lines and products."""
    revenue = DailyRevenueTable(lake.gold(DAILY_REVENUE))
    revenue.follow(lake.silver(entity), lake.silver(PRODUCTS.name))
    return revenue.read()


def run_payments(
    lake: Lakehouse, zone: LandingZone, entity: Entity = PAYMENTS
) -> DataFrame:
    """Process landed payment files through bronze, the quality gate and silver, and return the gold category table.

    Raises:
        CriticalRuleMissed: A critical quality rule failed. The new rows stay in bronze, and gold
            reflects the unchanged silver table.
    """
    if zone.source != entity.name:
        raise ValueError(
            f"the zone fills the bronze table {zone.source}, but the entity reads {entity.name}"
        )
    lake.set_up()
    BronzeLoader(lake, zone).load_batch()
    return _silver_to_gold(lake, SilverJob(lake, entity))


def run_catalog_payments(
    lake: Lakehouse,
    source_table: str,
    silver_table: str,
    gold_table: str,
    entity: Entity = PAYMENTS,
    *,
    full: bool = False,
) -> DataFrame:
    """Run the pipeline like :func:`run_payments`, reading the externally populated catalog table ``source_table``.

    The results are registered for SQL as ``silver_table`` and ``gold_table``. With ``full``, the whole
    source is read instead of only the rows ingested since the last run.
    """
    lake.name_table("silver", entity.name, silver_table)
    lake.name_table("gold", CATEGORY_METRICS, gold_table)
    return _silver_to_gold(lake, SilverJob(lake, entity, source_table), full)


def _silver_to_gold(lake: Lakehouse, job: SilverJob, full: bool = False) -> DataFrame:
    try:
        job.run(full=full)
    except CriticalRuleMissed:
        if job.table.exists():
            build_category_table(lake, job.entity.name)
        raise
    return build_category_table(lake, job.entity.name)


def run_sources(
    lake: Lakehouse, zones: Sequence[LandingZone], entity: Entity = PAYMENTS
) -> dict[str, RunRecord]:
    """Process each source through its own bronze table, quality gate and silver table, using ``entity`` as the template.

    A source may have several landing zones. A source halted by its quality gate is logged and does not block the others.
    Returns the silver run record for each source.
    """
    for zone in zones:
        BronzeLoader(lake, zone).load_batch()
    jobs = {
        zone.source: SilverJob(lake, replace(entity, name=zone.source))
        for zone in zones
    }
    for job in jobs.values():
        with logging_halts():
            job.run()
    return {source: job.last_run() for source, job in jobs.items()}


def run_order_lines(lake: Lakehouse, entity: Entity = ORDER_LINES) -> DataFrame:
    """Merge new bronze order lines into silver and return the refreshed gold daily revenue table."""
    lake.set_up()
    SilverJob(lake, entity).run()
    return build_daily_revenue(lake, entity.name)
