"""Detect benchmark passages in training documents with spaced seeds, using only built-in Spark functions.

A seed is the hash of the tokens that a mask selects from a short span, so a substituted token changes only
the seeds that include it (Ma, Tromp and Li, 2002). Document seeds are joined to benchmark seeds, and each
hit is then verified by comparing the surrounding tokens one by one.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    get,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fieldtally.llm.corpus import (
    DOCUMENT_KEY,
    select_with_document_key,
    read_corpus,
    join_on_document_key,
)
from fieldtally.llm.steps import store, stores_result
from fieldtally.operators.joins import join_on


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed configuration. An overlap is ``window`` consecutive benchmark tokens with at most ``substitutions`` changed.

    The ``masks`` must have equal length, with ``#`` marking the tokens to hash. They must also be lossless: for any
    set of substituted positions, at least one mask fits in the window without hashing any of them.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("###-#-##", "##--####")

    def __post_init__(self) -> None:
        if (
            len({len(mask) for mask in self.masks}) != 1
            or not self.span <= self.window <= 31
        ):
            raise ValueError(
                "The masks must be equally long, and fit into a window of at most 31 tokens"
            )
        placements = [
            {shift + pos for pos in offsets}
            for offsets in self.places
            for shift in range(self.margin + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"The masks miss an overlap with substitutions at {substituted}"
                )

    @property
    def span(self) -> int:
        """The length of a mask."""
        return len(self.masks[0])

    @property
    def margin(self) -> int:
        """The number of tokens a window can extend past a seed on either side."""
        return self.window - self.span

    @property
    def places(self) -> list[list[int]]:
        """The token offsets that each mask hashes."""
        return [
            [pos for pos, char in enumerate(mask) if char == "#"] for mask in self.masks
        ]

    @property
    def surroundings(self) -> range:
        """The token offsets, relative to a seed's start, covered by the windows that contain it."""
        return range(-self.margin, self.window)


def _tokenize(text_col: str) -> Column:
    """Extract lowercase alphanumeric tokens, so that matching ignores case, whitespace and punctuation."""
    return regexp_extract_all(lower(text_col), lit(r"[\p{L}\p{M}\p{N}]+"), 0).alias(
        "tokens"
    )


def _token_at(offset: int) -> Column:
    return get("tokens", col("start") + offset)


def _explode_seeds(df: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return one row per ``start`` position and mask, with its ``seed`` hash."""
    hashes = [
        xxhash64(lit(mask_id), *map(_token_at, offsets))
        for mask_id, offsets in enumerate(seeds.places)
    ]
    last_start = size("tokens") - seeds.span
    starts = when(last_start >= 0, sequence(lit(0), last_start))
    return df.withColumn("start", explode(starts)).withColumn(
        "seed", explode(array(*hashes))
    )


def _build_benchmark_seeds(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return each seed with its context tokens in ``around``. Duplicates across items keep the lowest ``item_id``."""
    return (
        _explode_seeds(benchmark.select("item_id", _tokenize("text")), seeds)
        .withColumn("around", array(*map(_token_at, seeds.surroundings)))
        .groupBy("seed", "around", (size("tokens") < seeds.window).alias("is_short"))
        .agg(F.min("item_id").alias("item_id"))
    )


def _verify_hits(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Compare the tokens around each seed hit and return the distinct windows that are true overlaps."""

    def to_bitmask(flags: list[Column]) -> Column:
        return sum(
            when(flag, lit(1 << pos).cast("long")).otherwise(0)
            for pos, flag in enumerate(flags)
        )

    context = [col("around")[pos] for pos in range(len(seeds.surroundings))]
    present = to_bitmask([tok.isNotNull() for tok in context])
    aligned = to_bitmask(
        [
            tok.isNotNull() & _token_at(pos).isNotNull()
            for tok, pos in zip(context, seeds.surroundings)
        ]
    )
    equal = to_bitmask(
        [tok == _token_at(pos) for tok, pos in zip(context, seeds.surroundings)]
    )
    length = when(col("is_short"), bit_count(present)).otherwise(seeds.window)
    compared = hits.withColumns(
        {"length": length, "aligned": aligned, "equal": equal}
    ).drop("tokens", "around")

    def count_window_bits(bitmask_col: str) -> Column:
        return expr(
            f"bit_count(shiftright({bitmask_col}, shift) & (shiftleft(1L, length) - 1))"
        )

    start = col("start") - seeds.margin + col("shift")
    return (
        compared.withColumn("shift", explode(lit(list(range(seeds.margin + 1)))))
        .withColumn("substitutions", col("length") - count_window_bits("equal"))
        .filter(count_window_bits("aligned") == col("length"))
        .filter(
            col("substitutions")
            <= when(col("is_short"), 0).otherwise(seeds.substitutions)
        )
        .select(
            *DOCUMENT_KEY,
            "item_id",
            start.alias("start"),
            (start + col("length")).alias("end"),
            "substitutions",
        )
        .distinct()
    )


@stores_result
def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    seeds_per_pass: int = 1_000_000,
) -> DataFrame:
    """Find the passages in ``docs`` that overlap an item in ``benchmark`` (``item_id``, ``text``).

    Each passage has the document key, a zero-based token range from ``start`` to ``end`` (exclusive), the matching
    ``item_ids`` and the minimum ``substitutions`` over its windows. Overlapping or adjacent windows are merged.

    The documents are never shuffled. The benchmark seeds are broadcast in buckets of about ``seeds_per_pass``,
    and each bucket requires one scan of the documents.

    An item shorter than a window must match exactly and in full. An item shorter than a mask is too short to
    indicate contamination and never matches, nor does null or empty text. Duplicate rows on either side count
    once. Texts are not truncated.
    """
    item_seeds = store(_build_benchmark_seeds(benchmark, seeds))
    num_passes = max(1, math.ceil(item_seeds.count() / seeds_per_pass))
    doc_seeds = _explode_seeds(select_with_document_key(docs, _tokenize("text")), seeds)
    buckets = (
        item_seeds.filter(pmod(xxhash64("seed", "around"), lit(num_passes)) == i)
        for i in range(num_passes)
    )
    matches = [
        store(_verify_hits(doc_seeds.join(broadcast(bucket), "seed"), seeds))
        for bucket in buckets
    ]

    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        reduce(DataFrame.unionByName, matches)
        .withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("passage", count_if("opens").over(doc_window))
        .groupBy(*DOCUMENT_KEY, "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.min("substitutions").alias("substitutions"),
        )
        .drop("passage")
    )


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, ``overlap_tokens`` and ``passages`` for each row of ``docs``."""
    overlaps = find_overlaps(docs, benchmark, seeds).groupBy(*DOCUMENT_KEY)
    overlaps = overlaps.agg(
        F.sum(col("end") - col("start")).alias("overlap_tokens"),
        sort_array(
            collect_list(struct("start", "end", "item_ids", "substitutions"))
        ).alias("passages"),
    )
    return join_on(
        select_with_document_key(docs), overlaps, DOCUMENT_KEY, "left", nulls_match=True
    ).select(
        "doc_id",
        col("passages").isNotNull().alias("contaminated"),
        coalesce("overlap_tokens", lit(0)).alias("overlap_tokens"),
        "passages",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows of ``docs`` that overlap a benchmark item, leaving the rest unchanged."""
    contaminated_keys = find_overlaps(docs, benchmark, seeds).select(*DOCUMENT_KEY)
    return join_on_document_key(docs, contaminated_keys, "left_anti").select("row.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which documents contain benchmark passages, and where."""
    return build_contamination_report(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )
