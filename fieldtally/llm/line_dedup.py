"""Corpus-wide removal of duplicate and near-duplicate lines, using only Spark built-in functions.

Signatures use one-permutation MinHash (Li, Owen and Zhang, 2012): each character shingle is hashed once onto
a hash ring. Each LSH band has a fixed cut point on the ring, and its key combines the nearest distinct hashes
preceding that point. Two lines collide in a band if both contain the nearest shingles of their union. This
gives the same collision probability as independent MinHashes at a fraction of the cost.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    encode,
    explode,
    flatten,
    get,
    inline,
    length,
    lit,
    ltrim,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from fieldtally.functions.columns import all_of
from fieldtally.llm.corpus import (
    DOCUMENT_KEY,
    select_with_document_key,
    read_corpus,
    join_on_document_key,
)
from fieldtally.llm.linking import JaccardLinker, ShingleSets, find_shared_buckets
from fieldtally.llm.steps import store, store_high_cardinality, stores_result
from fieldtally.operators.groups import Groups
from fieldtally.operators.joins import join_on, prefilter_by_keys

_LINE_KEY = (*DOCUMENT_KEY, "line_no")
_TRIM_CHARS = " \t\r"

# Lines are shingled in UTF-32, whose fixed width allows constant-time character indexing.
_CHAR_BYTES = 4

# Shingles per block, and blocks per line hashed by generated code. Neither setting affects the hash values.
_BLOCK = 64
_COMPILED_BLOCKS = 8

# Shingles hashed per lambda call, to amortize the call overhead.
_LAMBDA_BLOCK = 16

# Enough bits for the binary search to reach any position in the longest line Spark can hold as bytes.
_POSITION_BITS = 29

# Runs of equal hashes up to this length are skipped one element at a time.
_SHORT_RUN = 4


@dataclass(frozen=True)
class LineMinHash(ShingleSets):
    """MinHash LSH scheme defining the near-duplicate threshold and candidate generation for lines."""

    shingle_chars: int = 7
    percent: int = 80
    bands: int = 12
    hashes_per_band: int = 5

    def recall(self, similarity: float) -> float:
        """Return the probability of a collision in any band at this similarity (by default 0.991 at 0.8, 0.999 at 0.85)."""
        return 1 - (1 - similarity**self.hashes_per_band) ** self.bands

    def shingles(self, line: Column) -> Column:
        """Return the line's shingle hashes, padding both ends so that every character has equal weight."""
        return self._hashes(self._padded(line))

    def sign(self, lines: DataFrame) -> DataFrame:
        """Return one row per line and ``band``, replacing the ``line`` column with the band key as ``bucket``.

        Hashes are sorted once for all bands. Each band binary-searches for its cut point and steps back from there.
        """
        cut_points = [
            lit((band + 1) * 2**64 // self.bands - 2**63 - 1).cast("long")
            for band in range(self.bands)
        ]
        cursors = _seek_cut(
            self._rings(lines).select(
                "*", posexplode(array(*cut_points)).alias("band", "cut")
            )
        )
        cursors = cursors.withColumn("bucket", xxhash64("band", get("ring", "at")))
        for _ in range(self.hashes_per_band - 1):
            cursors = _step_back(cursors).withColumn(
                "bucket", xxhash64("bucket", get("ring", "at"))
            )
        return cursors.select(*lines.drop("line").columns, "band", "bucket")

    def _padded(self, line: Column) -> Column:
        padding = lit("\n" * (self.shingle_chars - 1))
        return encode(concat(padding, line, padding), "UTF-32")

    def _span(self, num_shingles: int) -> int:
        """Return the number of bytes covered by ``num_shingles`` consecutive shingles."""
        return (num_shingles + self.shingle_chars - 1) * _CHAR_BYTES

    def _hash(self, chars: Column, start: Column | int) -> Column:
        return xxhash64(substring(chars, start, self._span(1)))

    def _spelled_out(self, block: Column, num_shingles: int) -> Column:
        """Hash the first ``num_shingles`` shingles of ``block`` with an unrolled expression instead of a lambda."""
        return array(
            *[self._hash(block, 1 + i * _CHAR_BYTES) for i in range(num_shingles)]
        )

    def _hashes(self, chars: Column) -> Column:
        """Hash all shingles in ``chars``, which must contain at least one."""

        def get_offsets(segment: Column, step: int) -> Column:
            return sequence(
                lit(1), length(segment) - (self._span(1) - 1), lit(step * _CHAR_BYTES)
            )

        def split_blocks(data: Column) -> Column:
            return transform(
                get_offsets(data, _LAMBDA_BLOCK),
                lambda start: substring(data, start, block_bytes),
            )

        def hash_block(block: Column) -> Column:
            fallback = transform(
                get_offsets(block, 1), lambda start: self._hash(block, start)
            )
            return when(
                length(block) == block_bytes, self._spelled_out(block, _LAMBDA_BLOCK)
            ).otherwise(fallback)

        block_bytes = self._span(_LAMBDA_BLOCK)
        # Bind the bytes to a lambda variable to evaluate them once; a column would be copied for every block.
        return flatten(transform(transform(array(chars), split_blocks)[0], hash_block))

    def _rings(self, lines: DataFrame) -> DataFrame:
        """Replace the ``line`` column with ``ring``, the line's sorted shingle hashes.

        Spark interprets lambdas but generates code for plain expressions. Hashing is therefore unrolled for the
        first blocks, which cover most lines, and only the remainder of a long line goes through a lambda.
        """
        block = col("block")
        hash_cols = [f"hashes_{i}" for i in range(_COMPILED_BLOCKS)]
        num_shingles = ((length(block) - self._span(0)) / _CHAR_BYTES).cast("int")
        block_hashes = when(
            num_shingles > 0, self._spelled_out(block, _BLOCK)
        ).otherwise(array())
        tail_hashes = when(num_shingles > 0, self._hashes(block)).otherwise(array())

        df = lines.withColumn("chars", self._padded(col("line")))
        stride = _BLOCK * _CHAR_BYTES
        for i, name in enumerate(hash_cols):
            df = df.withColumn(
                "block",
                _codegen_barrier(
                    substring("chars", 1 + i * stride, self._span(_BLOCK))
                ),
            )
            truncated = when(
                num_shingles.between(1, _BLOCK - 1), F.slice(name, 1, num_shingles)
            ).otherwise(col(name))
            df = df.withColumn(name, block_hashes).withColumn(name, truncated)
        df = df.withColumn(
            "block",
            _codegen_barrier(substr("chars", lit(1 + _COMPILED_BLOCKS * stride))),
        )
        return df.select(
            *lines.drop("line").columns,
            sort_array(concat(*hash_cols, tail_hashes)).alias("ring"),
        )


def _codegen_barrier(value: Column) -> Column:
    """Return ``value`` unchanged. The explode starts a new generated method; the JVM optimizes small ones better."""
    return explode(array(value))


def _move_cursor(cursors: DataFrame, position: Column) -> DataFrame:
    """Set ``at`` to a zero-based ``position`` on the ring; -1 wraps around to the last element."""
    cursor = col("at")
    return cursors.withColumn("at", _codegen_barrier(position)).withColumn(
        "at", when(cursor < 0, size("ring") - 1).otherwise(cursor)
    )


def _seek_cut(cursors: DataFrame) -> DataFrame:
    """Binary-search the ring and set ``at`` to the index of the nearest hash at or before ``cut``."""
    cursors = cursors.withColumn("at", lit(-1))
    for bit in reversed(range(_POSITION_BITS)):
        cursors = cursors.withColumn(
            "at",
            F.expr(f"if(get(ring, `at` + {2**bit}) <= cut, `at` + {2**bit}, `at`)"),
        )
    return _move_cursor(cursors, col("at"))


def _step_back(cursors: DataFrame) -> DataFrame:
    """Move ``at`` to the previous distinct hash. Only long runs of duplicates require scanning the whole ring."""
    cursor = col("at")
    current_hash = get("ring", "at")
    prev_position = array_position("ring", current_hash).cast("int") - 2
    for offset in range(_SHORT_RUN, 0, -1):
        prev_position = when(
            get("ring", cursor - offset) == current_hash, prev_position
        ).otherwise(cursor - offset)
    return _move_cursor(cursors, prev_position)


def _trim_line(line: Column) -> Column:
    # Right-trimming scans the whole line, so skip it unless there is trailing whitespace.
    is_right_trimmed = all_of(~line.endswith(char) for char in _TRIM_CHARS)
    return when(is_right_trimmed, ltrim(line, lit(_TRIM_CHARS))).otherwise(
        btrim(line, lit(_TRIM_CHARS))
    )


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct trimmed, non-blank ``line`` with the location of its first occurrence."""
    lines = select_with_document_key(docs, split("text", "\n").alias("lines"))
    return (
        lines.select(*DOCUMENT_KEY, posexplode_outer("lines").alias("line_no", "line"))
        .withColumn("line", _trim_line(col("line")))
        # Group by the hash first so that the sort-based aggregate avoids most string comparisons.
        .groupBy(xxhash64("line"), "line")
        .agg(F.min(struct(*_LINE_KEY)).alias("place"))
        .filter(col("line") != "")
        .select("line", "place.*")
    )


@stores_result
def surviving_lines(docs: DataFrame, scheme: LineMinHash = LineMinHash()) -> DataFrame:
    """Return ``survivors`` per document key: the zero-based numbers of lines that come first in their component."""
    # Pivot to one row per line, which is much cheaper to write and read four times than one row per band.
    bucket_cols = {
        f"bucket_{band}": F.max(when(col("band") == band, col("bucket")))
        for band in range(scheme.bands)
    }
    signatures = store_high_cardinality(
        scheme.sign(_distinct_lines(docs))
        .groupBy(*_LINE_KEY)
        .agg(*[expr.alias(name) for name, expr in bucket_cols.items()])
        .withColumn("node", monotonically_increasing_id())
    )
    members = store(
        find_shared_buckets(
            signatures,
            lambda df: df.select("node", explode(array(*bucket_cols)).alias("bucket")),
        )
    )

    locations = signatures.drop(*bucket_cols)
    candidates = locations.join(
        members.select("node").distinct().hint("shuffle_hash"), "node"
    )
    candidates_by_doc = store(
        candidates.groupBy(*DOCUMENT_KEY).agg(
            collect_list(struct("node", "line_no")).alias("wanted")
        )
    )
    texts = prefilter_by_keys(
        select_with_document_key(docs, "text"), candidates_by_doc, DOCUMENT_KEY
    )
    items = store(
        join_on(
            texts,
            candidates_by_doc.hint("shuffle_hash"),
            DOCUMENT_KEY,
            "inner",
            nulls_match=True,
        )
        .withColumn("lines", split("text", "\n"))
        .select(*DOCUMENT_KEY, "lines", inline("wanted"))
        .select(
            *_LINE_KEY,
            "node",
            _trim_line(col("lines")[col("line_no")]).alias("content"),
        )
        .distinct()
        .withColumn("size", scheme.size(col("content")))
    )
    forest = JaccardLinker(items, scheme.percent, scheme).components(members)

    components = store(
        forest.find(items.select("node", struct(*_LINE_KEY).alias("place")))
    )
    duplicates = (
        Groups.of(components, ["root"])
        .with_totals(first=F.min("place"))
        .rows.filter("place != first")
    )
    dropped = duplicates.select("place.*").withColumnRenamed("line_no", "dropped")
    # Each partition holds few lines of any one document, so map-side aggregation would not reduce the shuffle.
    line_numbers = (
        locations.drop("node")
        .unionByName(dropped, allowMissingColumns=True)
        .repartition(*DOCUMENT_KEY)
    )
    retained = array_except(collect_list("line_no"), collect_list("dropped"))
    return line_numbers.groupBy(*DOCUMENT_KEY).agg(retained.alias("survivors"))


def _rewrite_documents(docs: DataFrame, scheme: LineMinHash) -> DataFrame:
    """Return each input ``row`` with its deduplicated ``text`` and non-blank line counts ``n_lines`` and ``n_kept``."""
    lines = col("lines")
    retained = coalesce("survivors", array().cast("array<int>"))
    blank_indices = F.filter(
        sequence(lit(0), size(lines) - 1), lambda i: _trim_line(lines[i]) == ""
    )
    output_lines = transform(sort_array(concat(retained, "blanks")), lambda i: lines[i])
    is_unchanged = size(retained) + size("blanks") == size(lines)
    return (
        join_on_document_key(
            docs, surviving_lines(docs, scheme).hint("shuffle_hash"), "left"
        )
        .withColumn("lines", split(coalesce("row.text", lit("")), "\n"))
        .withColumn("blanks", blank_indices)
        .select(
            "row",
            when(is_unchanged, col("row.text"))
            .otherwise(array_join(output_lines, "\n"))
            .alias("text"),
            (size(lines) - size("blanks")).alias("n_lines"),
            size(retained).alias("n_kept"),
        )
    )


def dedup_lines(docs: DataFrame, scheme: LineMinHash = LineMinHash()) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_lines`` and ``n_kept`` for each row of ``docs``.

    Lines are compared after trimming spaces, tabs and carriage returns, and are linked if the exact Jaccard
    similarity of their shingles meets the threshold. Only the first line of each connected component is kept,
    ordered by ``doc_id`` (nulls first) and then position. This also applies within a single document.

    Blank lines are preserved as formatting and are not counted. Null text stays null. Duplicate rows are treated
    as one document, and each receives the same result. Lines are never truncated.
    """
    return _rewrite_documents(docs.select("doc_id", "text"), scheme).select(
        "row.doc_id", "text", "n_lines", "n_kept"
    )


def drop_repeated_lines(
    docs: DataFrame, scheme: LineMinHash = LineMinHash()
) -> DataFrame:
    """Deduplicate the text of ``docs`` as in ``dedup_lines``, dropping rows with no non-blank lines left."""
    non_empty_docs = _rewrite_documents(docs, scheme).filter("n_kept > 0")
    return non_empty_docs.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with duplicate and near-duplicate lines removed."""
    return dedup_lines(read_corpus(spark, data_dir, "documents"))
