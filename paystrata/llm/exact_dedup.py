"""Exact deduplication with content-defined chunking, using only DataFrame functions.

Each text is split into chunks at content-defined boundaries. Each distinct chunk gets an ID that is
verified against its bytes, and a text's recipe is the ordered list of its chunk IDs. Two texts are
therefore equal if and only if their recipes are equal, regardless of hash collisions.

Text is shuffled once, as chunks already deduplicated within each task. All later steps shuffle only
recipes, which are about 1% of the size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    flatten,
    get,
    least,
    lit,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from paystrata.llm.columns import ascii_lower, let, row_key, text_or_empty
from paystrata.llm.selection import filter_survivors, mark_survivors
from paystrata.operators.joins import lookup_join
from paystrata.storage.scratch import materialize

# A chunk can end after any sentence or line, or after 1,024 characters without either.
_SENTENCE_PATTERN = r"[^\n.]{1,1024}[\n.]?|[\n.]"
_MAX_CHUNK_SIZE_FACTOR = 4

Transform = Callable[[Column], Column]


def split_into_chunks(text: Column, sentences_per_chunk: int = 16) -> Column:
    """Split ``text`` after each sentence whose hash is divisible by ``sentences_per_chunk``.

    An edit therefore changes only the surrounding chunk. To bound chunk size, a split is forced at
    four times the average number of sentences. An empty text has no chunks.
    """
    max_size = _MAX_CHUNK_SIZE_FACTOR * sentences_per_chunk

    def chunk_sentences(sentences: Column) -> Column:
        def is_boundary(pos: Column) -> Column:
            is_hash_boundary = (
                xxhash64(get(sentences, pos - 1)) % sentences_per_chunk == 0
            )
            return (pos == 0) | (pos == size(sentences)) | is_hash_boundary

        def chunk_span(start: Column, end: Column) -> Column:
            return transform(
                sequence(start, end - 1, lit(max_size)),
                lambda pos: concat_ws(
                    "", F.slice(sentences, pos + 1, least(lit(max_size), end - pos))
                ),
            )

        return let(
            F.filter(sequence(lit(0), size(sentences)), is_boundary),
            lambda cuts: flatten(
                transform(
                    F.slice(cuts, 2, size(cuts)),
                    lambda end, i: chunk_span(cuts[i], end),
                )
            ),
        )

    return let(regexp_extract_all(text, lit(_SENTENCE_PATTERN), 0), chunk_sentences)


def build_chunk_recipes(
    docs: DataFrame,
    *,
    normalize: Transform = ascii_lower,
    sentences_per_chunk: int = 16,
    chunk_hash: Transform = xxhash64,
) -> DataFrame:
    """Return the ``key``, ``n_rows``, ``text_sha256`` and ``recipe`` of each document.

    A chunk ID consists of its ``hash`` and a ``variant``, which numbers the distinct chunks that share
    that hash in this corpus. A weaker ``chunk_hash`` affects performance but not correctness.
    """
    normalized_df = docs.select(
        row_key().alias("key"), normalize(text_or_empty()).alias("text")
    )
    chunks_df = (
        normalized_df.withColumn("text_sha256", sha2("text", 256))
        .select(
            "key",
            "text_sha256",
            posexplode_outer(split_into_chunks(col("text"), sentences_per_chunk)),
        )
        .withColumnRenamed("col", "chunk")
        .withColumn("hash", chunk_hash(col("chunk")))
    )
    recipe_entry = struct("pos", "hash", coalesce("variant", lit(0)).alias("variant"))
    return (
        lookup_join(chunks_df, _resolve_hash_collisions(chunks_df), ["hash", "chunk"])
        .groupBy("key", "text_sha256")
        .agg(
            count_if(coalesce("pos", lit(0)) == 0).alias("n_rows"),
            transform(
                sort_array(collect_set(recipe_entry)), lambda x: x.dropFields("pos")
            ).alias("recipe"),
        )
    )


def _resolve_hash_collisions(chunks_df: DataFrame) -> DataFrame:
    """Detect hash collisions by comparing chunk bytes, and assign each colliding chunk a ``variant`` number."""
    hashes_df = chunks_df.groupBy("hash").agg(
        (F.min("chunk") == F.max("chunk")).alias("one_chunk")
    )
    collisions_df = materialize(hashes_df.filter("NOT one_chunk").select("hash"))
    variants_df = lookup_join(
        chunks_df.select("hash", "chunk"), collisions_df, ["hash"], "left_semi"
    ).distinct()
    return materialize(
        variants_df.withColumn(
            "variant", row_number().over(Window.partitionBy("hash").orderBy("chunk"))
        )
    )


def _mark_duplicates(docs: DataFrame, options: dict) -> DataFrame:
    return mark_survivors(build_chunk_recipes(docs, **options), "recipe", F.max("key"))


def find_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Group documents with identical normalized text and mark the one to keep in each group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256`` of the normalized text
    for each document. See :func:`build_chunk_recipes` for ``normalize`` and the other options.

    The document with the largest ID is kept; a null ID is kept only if the group has no other. Null and
    empty texts form one group. Rows with the same ID and text produce one output row, but all count
    towards ``group_size``. Rows that share only the ID are separate documents.
    """
    return _mark_duplicates(docs, options).select(
        "key.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate ``docs``, returning the rows that :func:`find_exact_duplicates` keeps with all their columns."""
    return filter_survivors(docs, _mark_duplicates(docs, options))
