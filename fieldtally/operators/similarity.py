"""Exact similarity join for strings within an edit distance of one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    explode,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
    when,
    xxhash64,
)

from fieldtally.operators.joins import lookup_join, tiled_join
from fieldtally.sources.scratch import materialize

# Maximum number of deletion positions per text, which keeps signature generation linear in its length.
MAX_CUTS = 512


def find_pairs_within_one_edit(
    df: DataFrame, blocking_keys: Sequence[str] = (), max_cuts: int = MAX_CUTS
) -> DataFrame:
    """Find pairs of records whose texts are equal or one insertion, deletion or substitution apart.

    ``df`` must have the non-null columns ``id``, ``text`` and those in ``blocking_keys``, on which both
    records of a pair must match. The result has the blocking keys, ``id_a`` < ``id_b``, and
    ``distance``. Distinct texts are compared rather than records, and only when they share a
    signature, so the cost scales with the size of the output.
    """
    df = materialize(df.withColumn("text_key", xxhash64(*blocking_keys, "text")))
    texts_df = df.groupBy(*blocking_keys, "text", "text_key").count()
    duplicates_df = texts_df.filter("count > 1").select(
        "text_key", col("text_key").alias("other_key")
    )
    candidates_df = (
        _find_candidates_by_signature(texts_df, blocking_keys, max_cuts)
        .unionByName(duplicates_df)
        .distinct()
    )

    left = materialize(lookup_join(df, candidates_df, ["text_key"], "inner"))
    right = df.withColumnsRenamed(
        {"id": "other_id", "text": "other_text", "text_key": "other_key"}
    )
    is_canonical_pair = (col("text_key") != col("other_key")) | (
        col("id") < col("other_id")
    )
    distance = when(col("text") == col("other_text"), 0).otherwise(
        levenshtein("text", "other_text", 1)
    )
    return (
        tiled_join(left, right, [*blocking_keys, "other_key"])
        .withColumn("distance", distance)
        .filter(is_canonical_pair & (col("distance") >= 0))
        .select(
            *blocking_keys,
            least("id", "other_id").alias("id_a"),
            greatest("id", "other_id").alias("id_b"),
            "distance"
        )
    )


def _find_candidates_by_signature(
    texts_df: DataFrame, blocking_keys: Sequence[str], max_cuts: int
) -> DataFrame:
    """Return key pairs for texts that become equal when a segment is deleted from each at the same offset.

    A segment is one character, or more if the text is longer than ``max_cuts``. Each text gets one signature
    per deleted segment, and another (``short`` = 1) that treats the segment as already missing a character.
    Texts that share a signature differ in only one segment, so their number does not grow with the table.
    """
    text = col("text")
    offset = col("at")
    missing_chars = col("short")
    full_length = greatest(length(text) + missing_chars, lit(1))
    segment_length = ceil(full_length / max_cuts).cast("int")
    # Deleting zero characters gives the same signature at every offset.
    last_offset = when(segment_length > missing_chars, full_length - 1).otherwise(0)
    remaining_text = concat(
        F.left(text, offset), substr(text, offset + segment_length - missing_chars + 1)
    )
    signatures_df = (
        texts_df.withColumn("short", explode(lit([0, 1])))
        .withColumn("at", explode(sequence(lit(0), last_offset, segment_length)))
        .select(
            "text_key",
            "at",
            "short",
            xxhash64(*blocking_keys, remaining_text).alias("signature"),
        )
    )
    other_signatures_df = signatures_df.toDF(
        "other_key", "other_at", "other_short", "signature"
    )
    is_candidate = (offset == col("other_at")) | (missing_chars != col("other_short"))
    # Force a sort-merge join: the planner cannot estimate the fan-out of the explodes and must not broadcast.
    return (
        signatures_df.join(other_signatures_df.hint("merge"), "signature")
        .filter(is_candidate & (col("text_key") < col("other_key")))
        .select("text_key", "other_key")
    )
