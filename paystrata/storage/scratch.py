"""Materialize and cache intermediate results so that they tolerate executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paystrata.session import session_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    A temporary folder stands in only on a local master, where every task sees the same disk.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="paystrata-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/paystrata/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and read them back, so they are computed only once.

    This truncates lineage like a checkpoint, but allows column pruning and accurate size statistics downstream.
    """
    folder = new_folder(rows.sparkSession, "stage")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    # Without this setting, AQE does not coalesce small partitions, and each is written as a separate file.
    with session_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def create_local_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few records, such as log entries, without requiring a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not records:
        return create_empty_df(spark, struct_type)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)
