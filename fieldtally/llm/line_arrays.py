"""Line deduplication with vectorized shingle hashing in NumPy.

Spark evaluates array functions element by element, which accounts for half the cost of ``line_dedup``. If executors
can run Python, this implementation avoids most of that overhead. Banding, joins and union-find are unchanged.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, posexplode

from fieldtally.llm.corpus import read_corpus
from fieldtally.llm.line_dedup import LineMinHash, dedup_lines

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Characters hashed per chunk, sized so that the arrays fit in the CPU cache.
_CHUNK_CHARS = 2**16

# Hashes are reduced to this many bits. The high bits hold the line index, so each chunk needs only one sort.
_RING_BITS = np.uint64(46)


def _hash_shingles(
    lines: pa.Array, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each chunk, yield the shingle hashes of the padded lines and the shingle count per line."""
    counts = pc.utf8_length(lines).to_numpy() + width - 1
    chunk_ends = [
        *np.flatnonzero(np.diff(np.cumsum(counts) // _CHUNK_CHARS)) + 1,
        len(lines),
    ]
    for start, end in zip([0, *chunk_ends], chunk_ends):
        text = ("\n" * (width - 1)).join(
            ["", *lines[start:end].to_numpy(zero_copy_only=False), ""]
        )
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
        hashes = np.zeros(len(code_points) - width + 1, np.uint64)
        for offset in range(width):
            hashes += code_points[offset : offset + len(hashes)]
            hashes *= _ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
        yield hashes * _ODD_MULTIPLIER, counts[start:end]


def _dedup_adjacent(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])]


def _iter_shingle_sets(lines: pa.Array, width: int) -> Iterator[np.ndarray]:
    for hashes, counts in _hash_shingles(lines, width):
        yield from map(_dedup_adjacent, np.split(hashes, np.cumsum(counts)[:-1]))


class ArrayLineMinHash(LineMinHash):
    """NumPy-backed ``LineMinHash``: same shingles, bands and edge-case handling, but a different hash function."""

    def shingles(self, line: Column) -> Column:
        width = self.shingle_chars

        @arrow_udf("array<long>")
        def compute_shingles(lines: pa.Array) -> pa.Array:
            return pa.array(
                [hashes.view(np.int64) for hashes in _iter_shingle_sets(lines, width)],
                pa.list_(pa.int64()),
            )

        return compute_shingles(line)

    def overlap(self, first: Column, second: Column, first_size: Column) -> Column:
        width = self.shingle_chars

        @arrow_udf("long")
        def count_shared_shingles(left: pa.Array, right: pa.Array) -> pa.Array:
            pairs = zip(
                _iter_shingle_sets(left, width), _iter_shingle_sets(right, width)
            )
            return pa.array(
                [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs],
                pa.int64(),
            )

        return count_shared_shingles(first, second)

    def size(self, line: Column) -> Column:
        width = self.shingle_chars

        @arrow_udf("long")
        def count_distinct_shingles(lines: pa.Array) -> pa.Array:
            return pa.array(map(len, _iter_shingle_sets(lines, width)), pa.int64())

        return count_distinct_shingles(line)

    def sign(self, lines: DataFrame) -> DataFrame:
        width = self.shingle_chars
        offsets = np.arange(self.hashes_per_band)
        cut_points = (
            np.arange(self.bands + 1, dtype=np.uint64) << _RING_BITS
        ) // np.uint64(self.bands)
        multipliers = np.cumprod(np.full(self.hashes_per_band, _ODD_MULTIPLIER))

        @arrow_udf("array<long>")
        def compute_band_keys(batch: pa.Array) -> pa.Array:
            keys = []
            for hashes, counts in _hash_shingles(batch, width):
                line_prefixes = np.arange(len(counts), dtype=np.uint64) << _RING_BITS
                rings = _dedup_adjacent(
                    np.repeat(line_prefixes, counts)
                    | hashes >> (np.uint64(64) - _RING_BITS)
                )
                positions = np.searchsorted(rings, line_prefixes[:, None] + cut_points)[
                    :, :, None
                ]
                start, end = positions[:, :1], positions[:, -1:]
                band_hashes = (
                    rings[start + (positions[:, :-1] - start + offsets) % (end - start)]
                    - line_prefixes[:, None, None]
                )
                keys.append(
                    ((band_hashes * multipliers).sum(axis=2) + cut_points[:-1])
                    .view(np.int64)
                    .ravel()
                )
            return pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * (len(cut_points) - 1), np.concatenate(keys)
            )

        return lines.select(
            *lines.drop("line").columns,
            posexplode(compute_band_keys("line")).alias("band", "bucket")
        )


def deduplicated_lines_by_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with duplicate and near-duplicate lines removed, using NumPy hashing."""
    return dedup_lines(read_corpus(spark, data_dir, "documents"), ArrayLineMinHash())
