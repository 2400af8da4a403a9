"""Keyed upsert (slowly changing dimension, type 1).

Source rows with new keys are inserted. A matching source row fully replaces every target row with
that key, if it differs. Nothing is deleted. Source-only columns are added to the target (schema evolution).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from paystrata.functions.hashing import record_digest
from paystrata.functions.text import quoted, build_struct
from paystrata.operators.joins import join_on, lookup_join, outer_lookup_join
from paystrata.operators.layout import LAYOUT_ONLY, coalesce_for_write
from paystrata.operators.sieve import BloomKeyFilter, sieve_of
from paystrata.operators.sizes import is_broadcastable, materialize_for_stats
from paystrata.operators.skipping import enable_bloom_filter, prune_by_keys
from paystrata.records import business_columns
from paystrata.storage.scratch import cached
from paystrata.storage.table import (
    DATA_FILE,
    DATA_FOLDER,
    PendingCommit,
    ProgressMarker,
    Table,
    Version,
    merge_schema,
)

ACTION_COLUMN = "_merge_action"
BEFORE_COLUMN = "_merge_before"
MERGE, TRACKED_MERGE = "merge", "tracked_merge"

_CHANGED_PREDICATE = f"{ACTION_COLUMN} IN ('insert', 'update')"
_COUNTED_ACTIONS = ("insert", "update", "unchanged")


class DuplicateKeyError(ValueError):
    """Raised when multiple source rows match one target row, which would make the merge nondeterministic."""


@dataclass(frozen=True)
class MergeCondition:
    """The match and update conditions of a merge.

    Attributes:
        keys: The join key columns.
        compare: A matched row is updated if any of these columns differs. Defaults to all business
            columns; using a stored row hash instead avoids reading them.
        only_newer: Update only if the source row is greater on the ``compare`` columns, in order.
            Late-arriving and replayed rows are then ignored.
        null_safe: Treat null keys as equal, as required for the grouping columns of an aggregate table.
        unique: Keys are expected to be unique on both sides, so joins can skip skew detection.
    """

    keys: Sequence[str]
    compare: Sequence[str] | None = None
    only_newer: bool = False
    null_safe: bool = False
    unique: bool = False

    @property
    def join_options(self) -> dict[str, bool]:
        return {"null_safe": self.null_safe, "unique": self.unique}

    def compared(self, schema: StructType) -> Sequence[str]:
        return self.compare or [
            name for name in schema.names if not name.startswith("_")
        ]

    def replaces(self, old: Column, new: Column) -> Column:
        """Return the update predicate, given structs of the same comparison columns for target and source."""
        return new > old if self.only_newer else ~new.eqNullSafe(old)


def _add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    existing = {column.lower() for column in df.columns}
    missing = {
        field.name: lit(None).cast(field.dataType)
        for field in schema
        if field.name.lower() not in existing
    }
    return df.withColumns(missing)


def _pack_rows(
    df: DataFrame, keys: Sequence[str], schema: StructType, struct_name: str
) -> DataFrame:
    """Select the keys and the full row as a struct of ``schema``, filling missing columns with null."""
    return _add_missing_columns(df, schema).select(
        *map(quoted, keys), build_struct(schema.names).alias(struct_name)
    )


def _resolve_merge_actions(
    joined: DataFrame,
    condition: MergeCondition,
    schema: StructType,
    track_changes: bool = False,
) -> DataFrame:
    """Resolve each (``_old``, ``_new``) pair to its output row and merge action."""
    old, new = (
        build_struct(condition.compared(schema), side) for side in ("_old", "_new")
    )
    action = (
        when(isnull("_old"), "insert")
        .when(isnull("_new"), "kept")
        .when(condition.replaces(old, new), "update")
        .otherwise("unchanged")
    )
    resolved = joined.select("_old", "_new", action.alias(ACTION_COLUMN)).selectExpr(
        f"IF({_CHANGED_PREDICATE}, _new, _old) AS _row",
        ACTION_COLUMN,
        f"IF({ACTION_COLUMN} = 'update', _old, NULL) AS {BEFORE_COLUMN}",
    )
    return resolved.select(
        "_row.*", ACTION_COLUMN, *([BEFORE_COLUMN] if track_changes else [])
    )


def preview_merge(
    target: DataFrame, source: DataFrame, condition: MergeCondition
) -> DataFrame:
    """Dry-run a merge and return the resulting rows with ``_merge_action`` and, for updates, ``_merge_before``."""
    schema = merge_schema(target.schema, source.schema)
    old = _pack_rows(target, condition.keys, schema, "_old")
    new = _pack_rows(source, condition.keys, schema, "_new")
    joined = outer_lookup_join(old, new, condition.keys, **condition.join_options)
    return _resolve_merge_actions(joined, condition, schema, track_changes=True)


def find_ambiguous_keys(
    target: DataFrame,
    source: DataFrame,
    condition: MergeCondition,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return target keys matched by multiple source rows, with counts of ``source_rows`` and distinct ``versions``.

    ``per`` names columns that divide the source into batches, each of which is checked independently.
    """
    keys = [quoted(key) for key in condition.keys]
    version_count = count_distinct(build_struct(business_columns(source))).alias(
        "versions"
    )
    duplicates = (
        source.groupBy(*per, *keys)
        .agg(F.count("*").alias("source_rows"), version_count)
        .filter("source_rows > 1")
    )
    return join_on(
        duplicates,
        target.select(*keys).distinct(),
        condition.keys,
        "inner",
        condition.null_safe,
    )


def _raise_on_ambiguous_keys(
    target: DataFrame, source: DataFrame, condition: MergeCondition
) -> None:
    duplicate = find_ambiguous_keys(target, source, condition).drop("versions").first()
    if duplicate:
        key = ", ".join(f"{name}={duplicate[name]!r}" for name in condition.keys)
        raise DuplicateKeyError(
            f"{duplicate['source_rows']} source rows match the target key {key}"
        )


@dataclass(frozen=True)
class PreparedMerge:
    """A merge whose files are written but not visible to readers until it is published."""

    draft: PendingCommit
    source: DataFrame
    matching: MergeCondition
    converts: bool
    matched: int

    @property
    def inserted(self) -> int:
        return self.draft.counts["insert"]

    @property
    def updated(self) -> int:
        return self.draft.counts["update"]

    @property
    def unchanged(self) -> int:
        return self.matched - self.updated

    def publish(self, mark: ProgressMarker | None = None) -> PreparedMerge:
        """Commit data and schema atomically. A no-op merge commits nothing."""
        if self.inserted or self.updated or self.converts:
            self.draft.publish(mark)
        return self

    def rows(self) -> DataFrame:
        """Return the full merged table with each row's ``action``: insert, update, unchanged or kept."""
        version = self.draft.version
        keys = self.matching.keys
        unaffected = replace(
            version, paths=[path for path in version.paths if path != version.written]
        )
        merged = (
            self.draft.rows()
            .drop(BEFORE_COLUMN)
            .unionByName(self.draft.table.read(unaffected), allowMissingColumns=True)
        )
        action = coalesce(ACTION_COLUMN, lit("kept"))
        if self.unchanged > self.draft.counts["unchanged"]:
            source_keys = materialize_for_stats(
                self.source.select(*map(quoted, keys)).distinct()
            ).withColumn("_sent", lit(True))
            merged = lookup_join(
                merged, source_keys, keys, **self.matching.join_options
            )
            action = when((action == "kept") & col("_sent"), "unchanged").otherwise(
                action
            )
        return merged.select(*map(quoted, version.schema.names), action.alias("action"))


def prepare_merge(
    table: Table,
    source: DataFrame,
    condition: MergeCondition,
    *,
    unique_source: bool = False,
    track_changes: bool = False,
    partition_by: Sequence[str] | None = None,
    backfill: Callable[[DataFrame], DataFrame] = lambda df: df,
    rewrite_all: bool = False,
) -> PreparedMerge:
    """Stage the result of merging ``source`` into ``table``, which is created if it does not exist.

    A column-pruned scan first drops source rows that would change nothing. Inserts are then appended, and
    only partitions containing updates are rewritten. A no-op merge writes nothing.
    Only rows whose key may be on both sides are joined; all others bypass the join.

    Args:
        unique_source: The caller has already deduplicated the source by key, so the check
            that raises :class:`DuplicateKeyError` can be skipped.
        track_changes: Store the pre-image of each updated row, for :func:`read_change_feed`.
        partition_by: The table's partition columns. Changing them triggers a one-time full rewrite.
        backfill: Fills in values on existing rows as they are rewritten, such as a hash or a partition column.
        rewrite_all: Rewrite every row, so that ``backfill`` applies to the whole table.
    """
    current, keys = table.version(), condition.keys
    schema = merge_schema(current.schema or StructType(), source.schema)
    partition_by = list(current.partition_by if partition_by is None else partition_by)
    base_version = replace(current, schema=schema)
    next_version = base_version.followed_by(
        TRACKED_MERGE if track_changes else MERGE, partition_by=partition_by
    )
    rewrite_all |= partition_by != list(current.partition_by)
    alters_table = rewrite_all or schema != current.schema
    if not unique_source:
        _raise_on_ambiguous_keys(table.read(base_version), source, condition)

    def pack_target_rows(df: DataFrame) -> DataFrame:
        return _pack_rows(backfill(df), keys, schema, "_old")

    def merge_rows(old: DataFrame, new: DataFrame) -> DataFrame:
        joined = outer_lookup_join(
            pack_target_rows(old),
            _pack_rows(new, keys, schema, "_new"),
            keys,
            **condition.join_options,
        )
        return _resolve_merge_actions(joined, condition, schema, track_changes)

    def tag_as_kept(old: DataFrame) -> DataFrame:
        return pack_target_rows(old).select("_old.*", lit("kept").alias(ACTION_COLUMN))

    def tag_as_insert(new: DataFrame) -> DataFrame:
        return _pack_rows(new, keys, schema, "_new").select(
            "_new.*", lit("insert").alias(ACTION_COLUMN)
        )

    def stage_commit(df: DataFrame, retained_paths: Sequence[str]) -> PendingCommit:
        counts = {
            name: expr(f"count_if({ACTION_COLUMN} = '{name}')")
            for name in _COUNTED_ACTIONS
        }
        with enable_bloom_filter(df.sparkSession, keys[0]):
            return table.draft(df, replace(next_version, paths=retained_paths), counts)

    def stage_full_rewrite(df: DataFrame) -> PreparedMerge:
        commit = stage_commit(df, retained_paths=())
        return PreparedMerge(
            commit,
            source,
            condition,
            alters_table,
            commit.counts["update"] + commit.counts["unchanged"],
        )

    target_with_paths = table.read(base_version, located=True)
    target = target_with_paths.drop(DATA_FILE, DATA_FOLDER)
    if not current.paths or rewrite_all and is_broadcastable(target):
        return stage_full_rewrite(
            _union_for_write(partition_by, merge_rows(target, source))
        )

    with ExitStack() as stack:
        enter = stack.enter_context
        source_count = enter(cached(source)).count()
        target_candidates, source_candidates, inserts = (
            prune_by_keys(target_with_paths, source, keys[0]),
            source,
            [],
        )
        # A new projection forces replanning, so the estimate uses the cache's measured size.
        is_large_source = not is_broadcastable(source.select("*"))
        if rewrite_all or is_large_source:
            # Use only shared keys for a large source: its full key set would saturate the Bloom filter.
            match_filter = enter(
                sieve_of(
                    source,
                    keys,
                    source_count,
                    also_in=target_candidates if is_large_source else None,
                )
            )
            target_candidates = match_filter.passed(target_candidates)
        if is_large_source:
            source_candidates, inserts = match_filter.passed(source), [
                tag_as_insert(match_filter.held_back(source))
            ]
        if rewrite_all:
            merged = merge_rows(match_filter.passed(target), source_candidates)
            return stage_full_rewrite(
                _union_for_write(
                    partition_by,
                    merged,
                    tag_as_kept(match_filter.held_back(target)),
                    *inserts,
                )
            )

        matches = enter(
            cached(
                _find_matches(target_candidates, source_candidates, condition, schema)
            )
        )
        folder_stats = (
            matches.groupBy(DATA_FOLDER)
            .agg(F.sum("_rows"), count_if("_stale"))
            .collect()
        )
        matched_count = sum(count for _, count, _ in folder_stats)
        stale_key_count = sum(count for *_, count in folder_stats)
        affected, unaffected = table.split(
            base_version, [folder for folder, _, count in folder_stats if count]
        )
        unchanged_keys = (
            matches.groupBy(*map(quoted, keys))
            .agg(F.max("_stale").alias("_stale"))
            .filter("NOT _stale")
        )
        if is_large_source and matched_count > 2 * stale_key_count:
            # Most matches are unchanged, so join the keys first to avoid shuffling their full rows.
            upsert_keys = lookup_join(
                source_candidates.select(*map(quoted, keys)),
                unchanged_keys,
                keys,
                "left_anti",
                **condition.join_options,
            )
            upsert_filter = enter(sieve_of(upsert_keys, keys, source_count))
            source_candidates, unchanged_keys = upsert_filter.passed(
                source_candidates
            ), upsert_filter.passed(unchanged_keys)
        upserts = lookup_join(
            source_candidates,
            unchanged_keys,
            keys,
            "left_anti",
            **condition.join_options,
        )
        stale_filter = enter(sieve_of(matches.filter("_stale"), keys, source_count))
        affected_rows = table.read(affected)
        output = _union_for_write(
            partition_by,
            merge_rows(stale_filter.passed(affected_rows), upserts),
            *inserts,
        )
        output = output.unionByName(
            tag_as_kept(stale_filter.held_back(affected_rows)), allowMissingColumns=True
        )
        if affected.paths or not all(df.isEmpty() for df in (*inserts, upserts)):
            commit = stage_commit(output, unaffected.paths)
        else:
            commit = PendingCommit(
                table,
                next_version,
                output.schema,
                dict.fromkeys(("rows", *_COUNTED_ACTIONS), 0),
            )
        return PreparedMerge(commit, source, condition, alters_table, matched_count)


def _union_for_write(
    partition_by: Sequence[str], joined: DataFrame, *unjoined: DataFrame
) -> DataFrame:
    """Union all inputs, rebalancing ``joined`` by partition along with any other input that needs a shuffle."""
    unshuffled = []
    for df in unjoined:
        if (coalesced := coalesce_for_write(df, partition_by)) is None:
            joined = joined.unionByName(df, allowMissingColumns=True)
        else:
            unshuffled.append(coalesced)
    output = joined.hint("rebalance", *partition_by) if partition_by else joined
    for df in unshuffled:
        output = output.unionByName(df, allowMissingColumns=True)
    return output


def _find_matches(
    target_with_paths: DataFrame,
    source: DataFrame,
    condition: MergeCondition,
    schema: StructType,
) -> DataFrame:
    """Return the row count (``_rows``) and whether any row needs an update (``_stale``) per matched key and target folder."""
    keys = [quoted(key) for key in condition.keys]
    compare_columns = condition.compared(schema)
    source = _add_missing_columns(source, schema)

    def flag_stale_rows(target: DataFrame, values: Column) -> DataFrame:
        old = target.select(*keys, DATA_FOLDER, values.alias("_old"))
        new = source.select(*keys, values.alias("_new"))
        joined = lookup_join(
            old, new, condition.keys, "inner", **condition.join_options
        )
        return joined.select(
            *keys,
            DATA_FOLDER,
            condition.replaces(col("_old"), col("_new")).alias("_stale"),
        )

    if condition.only_newer:
        # For target rows older than every source row, only the first comparison column needs to be read.
        first_column = col(quoted(compare_columns[0]))
        source_min = source.agg(F.min(first_column).cast("string")).first()[0]
        source_min = lit(source_min).cast(schema[compare_columns[0]].dataType)
        remaining = target_with_paths.filter(
            (first_column >= source_min) | first_column.isNull() | source_min.isNull()
        )
        matches = flag_stale_rows(
            target_with_paths.filter(first_column < source_min), struct(first_column)
        ).union(flag_stale_rows(remaining, build_struct(compare_columns)))
    else:
        matches = flag_stale_rows(target_with_paths, record_digest(compare_columns))
    return matches.groupBy(*keys, DATA_FOLDER).agg(
        F.count("*").alias("_rows"), F.max("_stale").alias("_stale")
    )


def merge_into(
    table: Table, source: DataFrame, condition: MergeCondition, **options
) -> PreparedMerge:
    """Merge ``source`` into ``table`` and commit the result. See :func:`prepare_merge` for the options."""
    return prepare_merge(table, source, condition, **options).publish()


def get_tracked_merges_after(
    table: Table, version_number: int | None
) -> list[Version] | None:
    """Return the tracked merges after ``version_number``, or None if any other operation also changed the data."""
    if version_number is None:
        return None
    changes = [
        version
        for version in table.versions_after(version_number)
        if version.operation not in LAYOUT_ONLY
    ]
    return (
        changes
        if all(version.operation == TRACKED_MERGE for version in changes)
        else None
    )


def read_change_feed(table: Table, version: Version) -> DataFrame:
    """Return the rows that a tracked merge inserted or updated, as ``before`` and ``after`` structs.

    ``before`` is null unless ``is_update``. Both are stored in the merge's data files, so they are committed with it.
    """
    if version.operation != TRACKED_MERGE:
        raise ValueError(
            f"version {version.number} of {table.path} is not a merge that tracked its changes"
        )
    file_schema = StructType(
        [
            *version.schema,
            StructField(ACTION_COLUMN, StringType()),
            StructField(BEFORE_COLUMN, version.schema),
        ]
    )
    changed = table.read_written(version, file_schema).filter(_CHANGED_PREDICATE)
    after = build_struct(version.schema.names).alias("after")
    return changed.select(
        (col(ACTION_COLUMN) == "update").alias("is_update"),
        col(BEFORE_COLUMN).alias("before"),
        after,
    )
