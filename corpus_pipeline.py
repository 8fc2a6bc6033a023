"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage consumes the full output of the previous stage. All stages except the last preserve their input
columns, regardless of column names, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from fieldtally.llm.corpus import read_corpus
from fieldtally.llm.decontamination import drop_contaminated
from fieldtally.llm.language_id import drop_language_outliers
from fieldtally.llm.line_dedup import drop_repeated_lines
from fieldtally.llm.mixing import mix_documents
from fieldtally.llm.near_duplicates import drop_near_duplicates
from fieldtally.llm.steps import store


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train on the ``lang`` labels and drop texts that match no known language, are null or contain no letters.

    Rows with a null ``lang`` are excluded from training but are still filtered on their text.
    """
    return drop_language_outliers(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines (keeping the first), drop rows with no lines left, and update ``n_chars``."""
    deduped_df = drop_repeated_lines(docs)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster. Rows with a null ID are dropped."""
    return drop_near_duplicates(docs)


def remove_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a passage from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents that contain words, returning one row per sample with its ``epoch`` and mix ``progress``."""
    return mix_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_overlaps),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
