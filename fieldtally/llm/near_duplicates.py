"""Near-duplicate document detection using MinHash LSH with tensored banding.

Standard banding computes separate minhashes for every hash table. Here each document gets two small sets
of half keys, and each (left, right) pair forms the bucket key for one table (Andoni and Indyk,
2006): 2 x 20 half keys of 3 minhashes each yield 400 tables from 120 minhashes instead of 2,400.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    xxhash64,
)

from fieldtally.llm.corpus import (
    DOCUMENT_KEY,
    select_with_document_key,
    join_distinct_documents,
    read_corpus,
)
from fieldtally.llm.linking import JaccardLinker, find_shared_buckets
from fieldtally.llm.steps import store, stores_result
from fieldtally.operators.groups import Groups
from fieldtally.operators.joins import join_on, lookup_join

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Number of shingles hashed per block, chosen so that the hash matrix fits in the CPU cache.
_BLOCK_SIZE = 2048


@dataclass(frozen=True)
class TensoredMinHash:
    """Shingle size, similarity threshold and LSH parameters for near-duplicate detection."""

    shingle_words: int = 5
    percent: int = 75
    halves: int = 20
    hashes_per_half: int = 3
    seed: int = 0

    def recall(self, similarity: float) -> float:
        """Return the probability that two documents with this similarity share an LSH bucket.

        This is 0.99997 at the default threshold.
        """
        return (1 - (1 - similarity**self.hashes_per_half) ** self.halves) ** 2


def shingle_set(text: bytes | None, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all shingles of ``shingle_words`` consecutive words.

    A shorter text forms a single shingle. Words are split on ASCII whitespace, and only A-Z are lowercased.
    """
    words = (text or b"").lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    num_shingles = max(len(words) - shingle_words + 1, 1)
    shingles = word_hashes[:num_shingles].copy()
    for offset in range(1, min(shingle_words, len(words))):
        shingles ^= shingles >> np.uint64(29)
        shingles *= _ODD_MULTIPLIER
        shingles += word_hashes[offset : offset + num_shingles]
    shingles.sort()
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def _minhash_signature(text: Column, scheme: TensoredMinHash) -> Column:
    """Return a struct of the shingle set's ``size``, 128-bit ``fingerprint``, and left and right ``halves``."""
    rng = np.random.default_rng(scheme.seed)
    shape = (2 * scheme.halves, scheme.hashes_per_half)
    permutations = rng.integers(
        2**32, size=(shape[0] * shape[1], 1), dtype=np.uint32
    ) | np.uint32(1)
    key_multipliers = rng.integers(2**64, size=shape, dtype=np.uint64) | np.uint64(1)

    def compute_half_keys(shingles: np.ndarray) -> np.ndarray:
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        block_mins = [
            (permutations * values[i : i + _BLOCK_SIZE]).min(axis=1)
            for i in range(0, len(values), _BLOCK_SIZE)
        ]
        return (
            (np.min(block_mins, axis=0).reshape(shape) * key_multipliers)
            .sum(axis=1)
            .view(np.int64)
        )

    @arrow_udf("size long, fingerprint binary, halves array<long>")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        sizes, fingerprints, half_keys = [], [], []
        for item in texts:
            shingles = shingle_set(item.as_py(), scheme.shingle_words)
            sizes.append(len(shingles))
            fingerprints.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            half_keys.append(compute_half_keys(shingles) if len(shingles) else [])
        fields = [
            pa.array(sizes, pa.int64()),
            pa.array(fingerprints),
            pa.array(half_keys, pa.list_(pa.int64())),
        ]
        return pa.StructArray.from_arrays(fields, ["size", "fingerprint", "halves"])

    return compute_signatures(text.cast("binary"))


def _shingles(text: Column, shingle_words: int) -> Column:
    @arrow_udf("array<long>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingle_set(item.as_py(), shingle_words).view(np.int64) for item in texts],
            pa.list_(pa.int64()),
        )

    return compute_shingles(text.cast("binary"))


def _find_lsh_buckets(signatures: DataFrame, halves_per_side: int) -> DataFrame:
    """Return the shared buckets across all LSH tables.

    Half keys unique to one shingle set cannot produce a collision, so they are dropped before pairing.
    """

    def explode_half_keys(df: DataFrame) -> DataFrame:
        exploded = df.select("node", posexplode("halves").alias("place", "bucket"))
        return exploded.select(
            "node", "bucket", (col("place") < halves_per_side).alias("is_left")
        )

    def build_table_keys(df: DataFrame) -> DataFrame:
        pairs = df.withColumn("left", explode("lefts")).withColumn(
            "right", explode("rights")
        )
        return pairs.select("node", xxhash64("left", "right").alias("bucket"))

    side_filters = {"lefts": col("is_left"), "rights": ~col("is_left")}
    shared = find_shared_buckets(signatures, explode_half_keys).groupBy("node")
    shared = shared.agg(
        *[
            collect_list(when(cond, col("bucket"))).alias(name)
            for name, cond in side_filters.items()
        ]
    )
    return store(find_shared_buckets(store(shared), build_table_keys))


@stores_result
def group_near_duplicates(
    docs: DataFrame, scheme: TensoredMinHash = TensoredMinHash()
) -> DataFrame:
    """Return the document key, ``n_shingles``, ``component_id`` and ``kept`` flag for each row of ``docs``.

    Documents are linked if the Jaccard similarity of their full shingle sets meets the threshold. Each
    connected component is identified by its minimum ``doc_id``, and that document is kept. Identical
    shingle sets are deduplicated before the search.

    A text that is null or has no words has no shingles and forms its own component. Duplicate rows get the
    same result. A row with a null ``doc_id`` can link others but is never kept. Texts are not truncated.
    """
    signatures = store(
        select_with_document_key(
            docs, _minhash_signature(col("text"), scheme).alias("signature")
        ).select(*DOCUMENT_KEY, "signature.*")
    )
    distinct_sets = store(
        signatures.filter("size > 0")
        .groupBy("fingerprint")
        .agg(
            F.min(
                struct(
                    isnull("doc_id").alias("nameless"), *DOCUMENT_KEY, "size", "halves"
                )
            ).alias("first")
        )
        .select("fingerprint", "first.*", monotonically_increasing_id().alias("node"))
    )
    bucket_members = _find_lsh_buckets(distinct_sets, scheme.halves)

    candidates = distinct_sets.select("node", "size", *DOCUMENT_KEY).join(
        bucket_members.select("node").distinct(), "node"
    )
    texts = join_on(
        select_with_document_key(docs, "text"),
        candidates,
        DOCUMENT_KEY,
        "inner",
        nulls_match=True,
    ).dropDuplicates(["node"])
    shingle_sets = store(
        texts.select(
            "node",
            "size",
            _shingles(col("text"), scheme.shingle_words).alias("content"),
        )
    )
    forest = JaccardLinker(shingle_sets, scheme.percent).components(bucket_members)

    with_roots = store(
        forest.find(distinct_sets.select("node", "fingerprint", "doc_id"))
    )
    component_ids = (
        Groups.of(with_roots, ["root"])
        .with_totals(least_id=F.min("doc_id"))
        .rows.select("fingerprint", "least_id")
    )
    component_id = coalesce("least_id", "doc_id")
    return lookup_join(
        signatures.drop("halves"), component_ids, ["fingerprint"]
    ).select(
        *DOCUMENT_KEY,
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        coalesce(col("doc_id") == component_id, lit(False)).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, scheme: TensoredMinHash = TensoredMinHash()
) -> DataFrame:
    """Deduplicate ``docs`` to one row per connected component, preserving all columns."""
    canonical_docs = group_near_duplicates(docs, scheme).filter("kept")
    return join_distinct_documents(
        docs,
        store(canonical_docs.groupBy(*DOCUMENT_KEY).agg(count("*").alias("repeats"))),
    ).select("row.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate component of every document in the corpus."""
    return group_near_duplicates(read_corpus(spark, data_dir, "documents")).drop(
        "text_hash"
    )
