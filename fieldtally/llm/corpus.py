"""Read the corpus tables and join per-document results back to their source rows.

The document key is ``doc_id`` plus a hash of the text. Rows that match on both are duplicates of one
document. Rows that share only an ID, or have a null ID, are distinguished by their text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, xxhash64

from fieldtally.operators.joins import join_on
from fieldtally.sources.tables import table_path

DOCUMENT_KEY = ("doc_id", "text_hash")


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``benchmark``, ``pages``, ``conversations`` or ``embeddings``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def select_with_document_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the document key and ``columns``."""
    return docs.select("doc_id", xxhash64("text").alias("text_hash"), *columns)


def join_on_document_key(
    docs: DataFrame, other: DataFrame, how: str, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Join ``docs`` to ``other`` on the document key and any ``extra_keys``.

    The columns of ``docs`` are nested in the struct ``row`` to avoid name collisions.
    """
    keyed_docs = select_with_document_key(docs, *extra_keys, struct("*").alias("row"))
    return join_on(
        keyed_docs, other, [*DOCUMENT_KEY, *extra_keys], how, nulls_match=True
    )


def join_distinct_documents(
    docs: DataFrame, selected: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Run an inner ``join_on_document_key`` and deduplicate the result on the join keys.

    ``selected`` must be materialized and have one row per selected document, with its row count in ``repeats``.
    Only documents with duplicates need a second shuffle.
    """
    unique_docs = join_on_document_key(
        docs, selected.filter("repeats = 1"), "inner", extra_keys
    )
    duplicates = selected.filter("repeats > 1")
    if duplicates.isEmpty():
        return unique_docs
    return unique_docs.unionByName(
        join_on_document_key(docs, duplicates, "inner", extra_keys).dropDuplicates(
            [*DOCUMENT_KEY, *extra_keys]
        )
    )
