"""Source mixing by temperature sampling, using only Spark built-in functions.

A source with a fraction p of all tokens gets a weight proportional to p ** exponent. Exponent 1 keeps the
natural distribution and exponent 0 weights all sources equally. Weights are converted to token budgets, and
each budget is filled by reading the source in blocks of documents, reshuffling the blocks every epoch.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

from fieldtally.llm.corpus import (
    DOCUMENT_KEY,
    select_with_document_key,
    join_distinct_documents,
    read_corpus,
)
from fieldtally.llm.steps import store, stores_result
from fieldtally.operators.joins import join_on, lookup_join
from fieldtally.operators.ordering import OrderedGroups, sum_before


@dataclass(frozen=True)
class MixingPolicy:
    """Settings for how much to flatten the source distribution and how many tokens to sample.

    The distribution is flattened until its entropy is ``target_entropy`` times that of a uniform distribution,
    provided no source exceeds ``max_epochs`` epochs. With a target of 1, only the epoch limit applies.
    ``token_budget`` is the total number of tokens to sample and defaults to the corpus size.
    """

    target_entropy: float = 0.98
    max_epochs: float = 4.0
    token_budget: int | None = None
    block_tokens: int = 65_536
    seed: int = 0

    def budget(self, size_counts: Mapping[int, int]) -> int:
        """Return the total token budget. ``size_counts`` maps each size in tokens to its number of sources."""
        available = sum(size * num_sources for size, num_sources in size_counts.items())
        if self.token_budget is None:
            return available
        if size_counts and self.token_budget > self.max_epochs * available:
            raise ValueError(
                f"{available} tokens cannot fill {self.token_budget} within {self.max_epochs} epochs"
            )
        return self.token_budget

    def exponent(self, size_counts: Mapping[int, int]) -> float:
        """Return the sampling exponent for ``size_counts``. Entropy and repetition both decrease as it increases."""
        if len(size_counts) < 2:
            return 1.0
        budget = self.budget(size_counts)
        min_size = min(size_counts)
        entropy_limit = self.target_entropy * math.log(sum(size_counts.values()))

        def is_too_flat(exponent: float) -> bool:
            total = _total_weight(size_counts, exponent)
            weights = {size: size**exponent / total for size in size_counts}
            entropy = -sum(
                size_counts[size] * weight * math.log(weight)
                for size, weight in weights.items()
            )
            return (
                entropy > entropy_limit
                or weights[min_size] * budget > self.max_epochs * min_size
            )

        return _binary_search(is_too_flat)


def _total_weight(size_counts: Mapping[int, int], exponent: float) -> float:
    return math.fsum(
        num_sources * size**exponent for size, num_sources in size_counts.items()
    )


def _binary_search(is_too_low: Callable[[float], bool]) -> float:
    """Return the smallest value in [0, 1] for which ``is_too_low`` is false, or 1 if there is none."""
    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if is_too_low(middle) else (low, middle)
    return high


def _compute_source_budgets(doc_sizes: DataFrame, policy: MixingPolicy) -> DataFrame:
    source_totals = store(
        doc_sizes.groupBy("source").agg(F.sum("tokens").alias("available"))
    )
    # Safe to collect: one row per distinct size, at most sqrt(2n) for n tokens regardless of the number of sources.
    size_counts = dict(sorted(source_totals.groupBy("available").count().collect()))
    exponent = policy.exponent(size_counts)
    weight = F.pow("available", lit(exponent)) / _total_weight(size_counts, exponent)
    budget = floor(
        least(
            weight * policy.budget(size_counts) + 0.5,
            col("available") * policy.max_epochs,
        )
    )
    return source_totals.withColumns(
        {"exponent": lit(exponent), "weight": weight, "budget": budget}
    )


@stores_result
def mixing_schedule(
    docs: DataFrame, policy: MixingPolicy = MixingPolicy(), tokens: Column | None = None
) -> DataFrame:
    """Build the sampling schedule, with one row for each time a document is sampled.

    The columns are the document key, ``source``, ``tokens``, ``epoch`` (zero-based), ``token_offset`` within the
    source's budget, ``progress`` (that offset as a fraction of the budget), the source's ``weight``, the
    ``exponent`` and ``repeats``. Reading in ``progress`` order maintains the source weights throughout.
    No budget is exceeded, and any shortfall is less than one document.

    ``tokens`` is the token count per document and defaults to the word count. Documents with no tokens are never
    sampled. A null source is treated as a separate source. Rows with the same id, text and source are deduplicated
    and counted in ``repeats``. Empty input produces an empty schedule.
    """
    tokens = regexp_count("text", lit(r"\S+")) if tokens is None else tokens
    doc_sizes = select_with_document_key(
        docs, "source", tokens.cast("long").alias("tokens")
    ).groupBy(*DOCUMENT_KEY, "source")
    doc_sizes = store(
        doc_sizes.agg(
            F.max("tokens").alias("tokens"), count("*").alias("repeats")
        ).filter("tokens > 0")
    )

    doc_hash = xxhash64(lit(policy.seed), *DOCUMENT_KEY)
    block_window = Window.partitionBy("source", "block").orderBy(
        doc_hash, *DOCUMENT_KEY
    )
    block_assignments = store(
        lookup_join(
            doc_sizes,
            _compute_source_budgets(doc_sizes, policy),
            ["source"],
            "inner",
            nulls_match=True,
        )
        .withColumn(
            "block", pmod(doc_hash, ceil(col("available") / policy.block_tokens))
        )
        .withColumn(
            "offset_in_block", F.sum("tokens").over(block_window) - col("tokens")
        )
    )

    last_epoch = expr("CAST((budget - 1) DIV available AS INT)")
    blocks = block_assignments.filter("budget > 0").groupBy(
        "source", "block", "budget", "available"
    )
    block_epochs = store(
        blocks.agg(F.sum("tokens").alias("block_size")).select(
            "source",
            "block",
            "block_size",
            explode(sequence(lit(0), last_epoch)).alias("epoch"),
        )
    )
    sort_keys = [
        "epoch",
        xxhash64(lit(policy.seed), "source", "epoch", "block"),
        "block",
    ]
    block_epochs = (
        OrderedGroups.of(block_epochs, ["source"], sort_keys)
        .scan(block_offset=sum_before("block_size"))
        .rows
    )
    return (
        join_on(
            block_assignments,
            block_epochs,
            ["source", "block"],
            "inner",
            nulls_match=True,
        )
        .withColumn("token_offset", col("block_offset") + col("offset_in_block"))
        .filter("token_offset + tokens <= budget")
        .withColumn("progress", col("token_offset") / col("budget"))
        .select(
            *DOCUMENT_KEY,
            "source",
            "tokens",
            "epoch",
            "token_offset",
            "progress",
            "weight",
            "exponent",
            "repeats",
        )
    )


def mix_documents(
    docs: DataFrame, policy: MixingPolicy = MixingPolicy(), tokens: Column | None = None
) -> DataFrame:
    """Return a row of ``docs`` for each time it is sampled, adding or overwriting ``epoch`` and ``progress``."""
    samples = mixing_schedule(docs, policy, tokens).groupBy(
        *DOCUMENT_KEY, "source", "repeats"
    )
    samples = store(
        samples.agg(collect_list(struct("epoch", "progress")).alias("draws"))
    )
    return join_distinct_documents(
        docs.drop("epoch", "progress"), samples, ["source"]
    ).select("row.*", inline("draws"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source mixing schedule for all documents."""
    return mixing_schedule(read_corpus(spark, data_dir, "documents")).drop(
        "text_hash", "repeats"
    )
