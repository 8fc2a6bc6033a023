"""Deduplicate chat log snapshots and render the conversations as training text.

A service that logs the whole history with every request stores a conversation once per exchange. Each
prefix of turns gets a rolling hash, and a conversation is dropped if its hash matches a proper prefix of another.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    length,
    lit,
    replace,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fieldtally.llm.corpus import read_corpus
from fieldtally.llm.steps import store
from fieldtally.operators.groups import Groups
from fieldtally.operators.joins import lookup_join
from fieldtally.operators.ordering import OrderedGroups, ScanAggregate, count_before
from fieldtally.operators.skew import Key

# The two 64-bit halves of a prefix hash.
_HASH_LANES = ("low", "high")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, the role, a newline, the text, ``closing`` and a newline. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"

    def defused(self, text: Column) -> Column:
        """Escape each marker in ``text`` with a zero-width space to prevent turn injection."""
        for marker in (self.opening, self.closing):
            text = replace(
                text, lit(marker), lit(f"{marker[:1]}\N{ZERO WIDTH SPACE}{marker[1:]}")
            )
        return text


def _prepare_turns(conversations: DataFrame) -> DataFrame:
    role = coalesce("role", lit("unknown"))
    text = coalesce("text", lit(""))
    turn_hashes = [
        xxhash64(lit(lane), role, text).alias(f"turn_{lane}") for lane in _HASH_LANES
    ]
    return conversations.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"), *turn_hashes
    )


def _order_turns(turns: DataFrame, key: Key) -> OrderedGroups:
    order_cols = ["turn", "role", *[f"turn_{lane}" for lane in _HASH_LANES]]
    return OrderedGroups.within(
        Groups.of(turns, key).reduce(lambda df: df.distinct()), order_cols
    ).scan(position=count_before())


def _null_safe_xor(first: Column, second: Column) -> Column:
    return coalesce(first, lit(0)).bitwiseXOR(coalesce(second, lit(0)))


def _find_maximal_conversations(turns: DataFrame, key: Key) -> DataFrame:
    """Return ``conv_id``, ``n_turns`` and ``copies`` for conversations that no other extends. No text is shuffled."""
    hashes = {lane: xxhash64("position", f"turn_{lane}") for lane in _HASH_LANES}
    rolling_hashes = {
        lane: ScanAggregate(hash_col, bit_xor, _null_safe_xor)
        for lane, hash_col in hashes.items()
    }
    # Each turn carries the hash of the turns before it, so these are exactly the proper prefixes.
    prefixes = store(_order_turns(turns.drop("text"), key).scan(**rolling_hashes).rows)
    conv_hashes = prefixes.groupBy("conv_id").agg(
        count("*").alias("n_turns"),
        *[bit_xor(hash_col).alias(lane) for lane, hash_col in hashes.items()],
    )
    deduped = conv_hashes.groupBy("n_turns", *_HASH_LANES).agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("copies")
    )
    prefix_hashes = (
        prefixes.select(col("position").alias("n_turns"), *_HASH_LANES)
        .filter("n_turns > 0")
        .distinct()
    )
    return store(
        deduped.join(prefix_hashes, ["n_turns", *_HASH_LANES], "left_anti").drop(
            *_HASH_LANES
        )
    )


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1_000,
) -> DataFrame:
    """Render the maximal conversations in a table of ``conv_id``, ``turn``, ``role`` and ``text``.

    The result has ``conv_id``, ``part``, ``n_turns``, ``copies``, the rendered ``text``, and ``trained_spans``:
    the zero-based, end-exclusive character ranges of the trained role's messages, including their closing markers.
    Duplicate conversations keep the lowest ``conv_id`` and are counted in ``copies``. A conversation with more than
    ``turns_per_row`` turns continues in parts 1, 2 and so on, which bounds the row size.

    Only the relative order of the turn numbers matters. Nulls sort first, and ties are broken by role and text hash.
    Duplicate rows count once. A null role becomes ``unknown``, null text becomes empty, and rows with a null
    ``conv_id`` form one conversation.
    """
    turns = _prepare_turns(conversations)
    key = Key(conversations, "conv_id")
    maximal_turns = lookup_join(
        turns, _find_maximal_conversations(turns, key), key, "inner", nulls_match=True
    )

    header = concat(lit(template.opening), template.defused(col("role")), lit("\n"))
    rendered = concat(
        header, template.defused(col("text")), lit(f"{template.closing}\n")
    )
    start = col("reached") - length("rendered") + length(header)
    end = col("reached") - 1
    span = when(
        col("role") == template.trained_role,
        struct(start.alias("start"), end.alias("end")),
    )
    part_window = Window.partitionBy("conv_id", "part").orderBy("position")
    return (
        _order_turns(maximal_turns, key)
        .rows.withColumns(
            {"part": expr(f"position DIV {turns_per_row}"), "rendered": rendered}
        )
        .withColumn("reached", F.sum(length("rendered")).over(part_window))
        .groupBy("conv_id", "part", "n_turns", "copies")
        .agg(
            array_join(
                sort_array(collect_list(struct("position", "rendered")))["rendered"], ""
            ).alias("text"),
            sort_array(collect_list(span)).alias("trained_spans"),
        )
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged conversations rendered as training text."""
    return format_chats(read_corpus(spark, data_dir, "conversations"))
