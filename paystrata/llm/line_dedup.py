"""Deduplicate lines shared by many documents, using an incremental index. DataFrame functions only.

The index is a set of LSM-style runs: Parquet tables of line hashes, bucketed and sorted by hash. Each
new batch is sort-merge anti-joined with every run to drop entries that cannot affect the result, and the
rest is written as a level-0 run. When a level reaches ``fan_in`` runs, they are compacted into one run at
the next level, so the run count and write amplification grow logarithmically with the number of
batches. Each batch is repartitioned to match the runs' buckets, so the joins never shuffle a run.

A line is normalized by trimming whitespace and lowercasing ASCII letters. Its hash is the SHA-256 of
the normalized line, truncated to 128 bits.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    expr,
    floor,
    isnull,
    least,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    unhex,
    when,
)

from paystrata.llm.columns import WHITE_SPACE, ascii_lower, let, row_key, text_or_empty
from paystrata.operators.joins import lookup_join
from paystrata.operators.sizes import estimate_task_count
from paystrata.session import parallelism
from paystrata.storage.files import Folder, Journal
from paystrata.storage.scratch import new_folder, materialize

# Per line hash: the number of documents counted and the largest doc_id among them.
_INDEX_ENTRY_SCHEMA = "hash binary, documents bigint, owner bigint"


class LineIndex:
    """Incremental index of line hashes, persisted in ``folder``. Supports one writer at a time.

    A line is *common* if its normalized form has at least ``min_length`` code points and occurs in at least
    ``min_documents`` documents. An existing index must be opened with the same two thresholds, and keeps
    its original number of ``buckets``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        min_length: int = 20,
        min_documents: int = 3,
        fan_in: int = 3,
        buckets: int | None = None,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self._spark = spark
        self._folder = Folder(spark, folder).path
        self._min_length = min_length
        self._min_documents = min_documents
        self._fan_in = fan_in
        self._journal = Journal(spark, f"{self._folder}/state")
        self._version = self._journal.last_number()
        thresholds = {"min_length": min_length, "min_documents": min_documents}
        self._state = {
            "rule": thresholds,
            "buckets": buckets or parallelism(spark),
            "last_batch": -1,
            "levels": [],
        }
        if self._version:
            self._state = self._journal.read(self._version)
        if self._state["rule"] != thresholds:
            raise ValueError(
                f"the index in {folder} was built with {self._state['rule']}"
            )

    @property
    def levels(self) -> list[list[str]]:
        """Paths of the active runs, by level. Runs replaced by compaction stay on disk but are no longer listed."""
        return [
            [f"{self._folder}/{run}" for run in level]
            for level in self._state["levels"]
        ]

    def add(self, docs: DataFrame, batch_id: int) -> None:
        """Index a batch of documents, none of which may have appeared in an earlier batch.

        ``batch_id`` increases monotonically, as in ``foreachBatch``. An id at or below the last one is ignored,
        so an interrupted job is safe to rerun.
        """
        self._add_lines(self._lines(docs), batch_id)

    def common_lines(self) -> DataFrame:
        """Return each common line's ``hash`` and ``owner``, the largest id of any document containing it."""
        merged = self._merged([run for level in self._state["levels"] for run in level])
        return merged.filter(col("documents") >= self._min_documents).select(
            "hash", "owner"
        )

    def clean(self, docs: DataFrame) -> DataFrame:
        """Remove common lines from all documents except their owners. See :func:`dedup_lines` for the output schema."""
        return self._cleaned(docs, self._lines(docs))

    def add_and_clean(self, docs: DataFrame, batches: int) -> DataFrame:
        """:meth:`add` a corpus in batches by id range and :meth:`clean` it, hashing its lines only once.

        Ranges are processed in descending order, so a line's owner is final as soon as the line is common.
        """
        lines = materialize(
            self._lines(docs).withColumn(
                "range", _id_range_bucket(docs, col("key.doc_id"), batches)
            )
        )
        for range_index in range(batches):
            self._add_lines(
                lines.filter(col("range") == range_index), self._state["last_batch"] + 1
            )
        return self._cleaned(docs, lines)

    def _lines(self, docs: DataFrame) -> DataFrame:
        """Return the document ``key``, position ``pos`` and ``hash`` of each line that meets the minimum length."""
        keyed_docs = docs.select(row_key().alias("key"), "text")
        lines = keyed_docs.select("key", posexplode(split(text_or_empty(), "\n")))
        trimmed = btrim("col", lit(WHITE_SPACE))
        line_hash = unhex(substring(sha2(ascii_lower(trimmed), 256), 1, 32))
        return lines.filter(length(trimmed) >= self._min_length).select(
            "key", "pos", line_hash.alias("hash")
        )

    def _add_lines(self, lines: DataFrame, batch_id: int) -> None:
        if batch_id <= self._state["last_batch"]:
            return
        hash_doc_pairs = lines.select("hash", "key.doc_id").distinct()
        entries = hash_doc_pairs.groupBy("hash").agg(
            count("*").alias("documents"), F.max("doc_id").alias("owner")
        )
        entries = entries.repartition(self._state["buckets"], "hash")
        levels = [list(level) for level in self._state["levels"]]
        for run in (run for level in levels for run in level):
            entries = self._unsettled(entries, self._read(run))

        new_run = self._write(entries)
        for level in levels:
            level.append(new_run)
            if len(level) < self._fan_in:
                break
            new_run = self._write(self._merged(level))
            level.clear()
        else:
            levels.append([new_run])

        state = {**self._state, "last_batch": batch_id, "levels": levels}
        self._journal.write(self._version + 1, state)
        self._version, self._state = self._version + 1, state

    def _unsettled(self, entries: DataFrame, run: DataFrame) -> DataFrame:
        """Drop entries already common in ``run`` with an equal or larger owner id, as they cannot affect the result."""
        common = run.filter(col("documents") >= self._min_documents).selectExpr(
            "hash AS seen", "owner AS seen_in"
        )
        return entries.join(
            common.hint("merge"), expr("hash = seen AND owner <= seen_in"), "left_anti"
        )

    def _merged(self, runs: list[str]) -> DataFrame:
        # Read without bucketing: Spark 4.1 incorrectly treats a union of bucketed scans as co-partitioned.
        entries = self._spark.read.schema(_INDEX_ENTRY_SCHEMA).parquet(
            *(f"{self._folder}/{run}" for run in runs)
        )
        return entries.groupBy("hash").agg(
            F.sum("documents").alias("documents"), F.max("owner").alias("owner")
        )

    def _cleaned(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        dropped = lookup_join(
            lines, materialize(self.common_lines()), ["hash"], "inner"
        ).filter("NOT key.doc_id <=> owner")
        drops_by_doc = materialize(
            dropped.groupBy("key").agg(collect_set("pos").alias("lost"))
        )
        texts = docs.select(row_key().alias("key"), text_or_empty().alias("text")).join(
            drops_by_doc, "key", "left"
        )

        def rebuild_text(all_lines: Column) -> Column:
            retained_positions = array_except(
                sequence(lit(0), size(all_lines) - 1), "lost"
            )
            return concat_ws(
                "\n", transform(retained_positions, lambda pos: all_lines[pos])
            )

        text_lines = split("text", "\n")
        return texts.select(
            "key.doc_id",
            when(isnull("lost"), col("text"))
            .otherwise(let(text_lines, rebuild_text))
            .alias("text"),
            size(text_lines).cast("long").alias("n_lines"),
            coalesce(array_size("lost"), lit(0)).cast("long").alias("n_dropped"),
        )

    def _write(self, entries: DataFrame) -> str:
        run = f"run-{uuid.uuid4().hex}"
        writer = (
            entries.write.format("parquet")
            .bucketBy(self._state["buckets"], "hash")
            .sortBy("hash")
        )
        with self._table_name() as name:
            writer.saveAsTable(name, path=f"{self._folder}/{run}")
        return run

    def _read(self, run: str) -> DataFrame:
        with self._table_name() as name:
            bucket_spec = f"CLUSTERED BY (hash) SORTED BY (hash) INTO {self._state['buckets']} BUCKETS"
            statement = f"CREATE TABLE {name} ({_INDEX_ENTRY_SCHEMA}) USING parquet {bucket_spec} LOCATION {{folder}}"
            self._spark.sql(statement, folder=f"{self._folder}/{run}")
            return self._spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark reads bucketing metadata only from its catalog. The table is external, so dropping it keeps the files.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")


def dedup_lines(docs: DataFrame, *, batches: int = 4, **options) -> DataFrame:
    """Remove common lines from all documents except their owners.

    Returns ``doc_id``, the cleaned ``text``, ``n_lines`` and ``n_dropped`` for each row. The corpus is added to
    a new :class:`LineIndex` configured with ``options``. The number of ``batches`` does not change the result.

    Null or empty text counts as one empty line. An owner keeps all its copies of a line. Rows with the same
    id count as one document and are each cleaned; null counts as the smallest id.
    """
    spark = docs.sparkSession
    index = LineIndex(
        spark,
        new_folder(spark, "lines"),
        **{"buckets": estimate_task_count(docs), **options},
    )
    return index.add_and_clean(docs, batches)


def _id_range_bucket(docs: DataFrame, doc_id: Column, num_ranges: int) -> Column:
    """Assign each id to an equal-width range, numbered in descending id order. Null ids go in the last range."""
    min_id, max_id = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    width = ((max_id or 0) - (min_id or 0) + 1) / num_ranges
    return least(floor((float(max_id or 0) - doc_id) / width), lit(num_ranges - 1))
