"""Format conversations for training as text segments with a loss mask.

A :class:`ChatTemplate` defines the turn delimiters and a finite-state machine whose state is the role
of the previous turn. Each turn is one transition: it is validated against the allowed transitions and
emits a header, the escaped text and a closing delimiter.

To avoid collecting a long conversation in one task, turns are split into blocks by turn number and
processed in parallel. Each block starts in the previous block's final state, which a small aggregation
precomputes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    flatten,
    floor,
    format_string,
    lag,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    url_decode,
    url_encode,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paystrata.llm.columns import text_or_empty

START_STATE = None


@dataclass(frozen=True)
class ChatTemplate:
    """The turn delimiters and allowed role transitions of a chat format.

    ``header`` must contain ``{role}`` exactly once, and ``closing`` must start with one of the ``controls``.
    ``transitions`` maps each state (:data:`START_STATE` or a role) to the roles allowed next. Text from
    ``learned_roles`` counts towards the loss, as do their closing delimiters if ``learn_closing`` is set.
    """

    header: str
    closing: str
    controls: Sequence[str]
    transitions: Mapping[str | None, Sequence[str]]
    final_roles: Sequence[str]
    learned_roles: Sequence[str]
    learn_closing: bool = False

    def __post_init__(self):
        if self.header.count("{role}") != 1 or not re.search(
            r"\{role\}[^\w.*%+-]", self.header
        ):
            raise ValueError(
                "the header must hold {role} once, followed by a character that ends a name"
            )
        if not self.closing.startswith(tuple(self.controls)):
            raise ValueError("the closing must start with a control string")
        heads = {control[:1] for control in self.controls}
        tails = [control[1:] for control in self.controls]
        if (
            not all(tails)
            or "\\" in "".join(self.controls)
            or heads & set("".join(tails))
        ):
            raise ValueError(
                "a control string needs no backslash, and a first character that only starts them"
            )

    def escape(self, text: Column) -> Column:
        """Insert a backslash after the first character of each control string, even if it is already escaped."""
        return regexp_replace(text, self._heads(after=""), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`, restoring the original text exactly."""
        return regexp_replace(text, "({})\\\\".format(self._heads(after=r"\\")), "$1")

    def _heads(self, after: str) -> str:
        return "|".join(
            rf"{re.escape(control[0])}(?={after}\\*{re.escape(control[1:])})"
            for control in self.controls
        )

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether the transition from ``state`` to ``role`` is allowed."""
        allowed = lit(False)
        for from_state, next_roles in self.transitions.items():
            allowed |= state.eqNullSafe(from_state) & role.isin(*next_roles)
        return allowed

    def emit(self, role: Column, text: Column) -> Column:
        """Build a turn's header, text and closing segments. The role is percent-encoded to prevent header injection."""
        prefix, suffix = map(lit, self.header.split("{role}"))
        is_learned_role = role.isin(*self.learned_roles)
        segments = (
            (concat(prefix, url_encode(role), suffix), lit(False)),
            (self.escape(text), is_learned_role),
            (lit(self.closing), is_learned_role & self.learn_closing),
        )
        return array(
            *(
                struct(content.alias("text"), loss.alias("loss"))
                for content, loss in segments
            )
        )

    def parse(self, formatted_text: Column) -> Column:
        """Parse formatted text into the ``role`` and original ``text`` of each turn."""
        prefix, suffix = map(re.escape, self.header.split("{role}"))
        turn_pattern = lit(f"(?s){prefix}(.*?){suffix}(.*?){re.escape(self.closing)}")
        return zip_with(
            regexp_extract_all(formatted_text, turn_pattern, 1),
            regexp_extract_all(formatted_text, turn_pattern, 2),
            lambda role, text: struct(
                url_decode(role).alias("role"), self.unescape(text).alias("text")
            ),
        )


CHATML = ChatTemplate(
    header="<|im_start|>{role}\n",
    closing="<|im_end|>\n",
    controls=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
    transitions={
        START_STATE: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    },
    final_roles=("assistant",),
    learned_roles=("assistant",),
)


def format_conversations(
    turns: DataFrame, template: ChatTemplate = CHATML, *, max_turns: int = 1024
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``first_turn``, ``n_turns``, ``segments`` (each a ``text`` and a ``loss`` flag),
    ``errors`` and ``is_whole``. A conversation numbered from 0 with up to ``max_turns`` turns produces a
    single row. Others are split into parts of at most ``max_turns`` turns. ``first_turn`` is the number
    of preceding turns and defines the order of the parts.

    Invalid role transitions and invalid final roles are reported in ``errors``. Such turns are still
    formatted, and validation continues from their role. Turns are ordered by number (nulls last), then by
    role and text. Duplicate rows are separate turns, a null role or text is treated as empty, and all
    rows with a null ``conv_id`` form one conversation.
    """
    block_number = coalesce(floor(col("turn") / max_turns), lit(2**63 - 1))
    keyed_df = turns.select(
        struct(
            col("conv_id").cast("long").alias("conv_id"), block_number.alias("number")
        ).alias("block"),
        "turn",
        coalesce(col("role").cast("string"), lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    window = Window.partitionBy("block").orderBy("turn", "role", "text")
    transitions_df = keyed_df.join(
        _compute_block_entry_states(keyed_df), "block"
    ).withColumns(
        {
            "step": row_number().over(window) - 1,
            "state": coalesce(lag("role").over(window), "entry_state"),
        }
    )

    state = col("state")
    role = col("role")
    position = col("turns_before") + col("step")
    state_name = coalesce(state, lit("the start"))
    transition_error = format_string(
        "turn %d: '%s' cannot follow %s", position, role, state_name
    )
    has_invalid_final_role = (position == col("all_turns") - 1) & ~role.isin(
        *template.final_roles
    )
    errors = array(
        when(~template.allows(state, role), transition_error),
        when(
            has_invalid_final_role,
            format_string("turn %d: '%s' cannot be last", position, role),
        ),
    )
    formatted_turn = struct(
        "step",
        template.emit(role, col("text")).alias("segments"),
        errors.alias("errors"),
    )
    parts_df = transitions_df.groupBy("block", floor(col("step") / max_turns)).agg(
        F.min(position).alias("first_turn"),
        count("*").alias("n_turns"),
        (count("*") == F.max("all_turns")).alias("is_whole"),
        sort_array(collect_list(formatted_turn)).alias("it"),
    )
    return parts_df.select(
        "block.conv_id",
        "first_turn",
        "n_turns",
        flatten("it.segments").alias("segments"),
        array_compact(flatten("it.errors")).alias("errors"),
        "is_whole",
    )


def _compute_block_entry_states(df: DataFrame) -> DataFrame:
    """Return each block's entry state, its number of preceding turns and its conversation's total turn count."""
    blocks_df = df.groupBy("block").agg(
        count("*").alias("turns"), F.max(struct("turn", "role")).alias("last")
    )
    conversation_window = Window.partitionBy("block.conv_id")
    ordered_window = conversation_window.orderBy("block.number")
    return blocks_df.select(
        "block",
        lag("last.role").over(ordered_window).alias("entry_state"),
        (F.sum("turns").over(ordered_window) - col("turns")).alias("turns_before"),
        F.sum("turns").over(conversation_window).alias("all_turns"),
    )


def concat_segments(segments: Column) -> Column:
    """Concatenate the text of an array of segments."""
    return concat_ws("", segments["text"])


def compute_conversation_digests(
    parts_df: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Compute checksums and counts for auditing formatted conversations, with one row per ``conv_id``.

    ``n_turns`` and ``turns_sha256`` (over each turn's role, newline, text, newline) come from parsing the
    formatted text. ``loss_chars`` and ``loss_sha256`` cover the unescaped text of the segments flagged
    with ``loss``. The output also includes ``formatted_chars`` and ``n_errors``.

    Single-part conversations are hashed before the shuffle, so their text is not shuffled again. SHA-256
    is sequential, so the parts of a longer conversation stream through one task, a batch at a time.
    """

    def digest_if_whole(text: Column) -> Column:
        return when(col("is_whole"), unhex(sha2(text, 256))).otherwise(
            text.cast("binary")
        )

    formatted = concat_segments(col("segments"))
    targets = transform(
        F.filter("segments", lambda seg: seg["loss"]),
        lambda seg: template.unescape(seg["text"]),
    )
    turn_texts = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parsed_df = parts_df.withColumns(
        {"turns": template.parse(formatted), "learned": concat_ws("", targets)}
    ).select(
        "conv_id",
        "first_turn",
        "is_whole",
        digest_if_whole(concat_ws("", turn_texts)).alias("turns_sha256"),
        digest_if_whole(col("learned")).alias("loss_sha256"),
        size("turns").alias("n_turns"),
        length("learned").alias("loss_chars"),
        length(formatted).alias("formatted_chars"),
        size("errors").alias("n_errors"),
    )
    schema = StructType.fromDDL(
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
        " formatted_chars bigint, n_errors bigint"
    )
    arrow_schema = to_arrow_schema(schema)

    def aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        summaries = (
            _folded(conv_id, group)
            for conv_id, group in groupby(rows, lambda row: row["conv_id"])
        )
        while output_rows := list(islice(summaries, 10_000)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return (
        parsed_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
        .mapInArrow(aggregate, schema)
    )


def _folded(conv_id: int | None, parts: Iterator[dict]) -> dict:
    hashers = {"turns_sha256": hashlib.sha256(), "loss_sha256": hashlib.sha256()}
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_errors"), 0)
    for part in parts:
        if part["is_whole"]:
            return part | {name: part[name].hex() for name in hashers}
        for name, hasher in hashers.items():
            hasher.update(part[name])
        for name in totals:
            totals[name] += part[name]
    return {
        "conv_id": conv_id,
        **totals,
        **{name: hasher.hexdigest() for name, hasher in hashers.items()},
    }
