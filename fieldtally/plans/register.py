"""Join keys and helpers for the job register, in which rows sharing an id are exact duplicates."""

from pyspark.sql import DataFrame

from fieldtally.functions.columns import ColumnOrName
from fieldtally.operators.joins import lookup_join
from fieldtally.operators.partitioning import is_broadcastable
from fieldtally.operators.skew import Key


def job_key(df: DataFrame) -> Key:
    """Return the job id join key, which is skewed by placeholder values such as ``N/A``."""
    return Key(df, "intervention_id")


def biller_key(df: DataFrame) -> Key:
    """Return the subcontractor id join key, which is skewed by the largest subcontractors."""
    return Key(df, "subcontractor_id")


def distinct_jobs(interventions: DataFrame, *cols: ColumnOrName) -> DataFrame:
    """Return one row per job with its id and ``cols``."""
    return interventions.select("intervention_id", *cols).distinct()


def partition_jobs_by_id(interventions: DataFrame, *cols: ColumnOrName) -> DataFrame:
    """Deduplicate jobs, leaving them partitioned and sorted by id so a join on it avoids a shuffle."""
    return interventions.select("intervention_id", *cols).dropDuplicates(
        ["intervention_id"]
    )


def join_registered_jobs(
    df: DataFrame, interventions: DataFrame, *cols: str
) -> DataFrame:
    """Inner join the stored rows in ``df`` to the job register, adding each job's ``cols``."""
    if is_broadcastable(df):
        # Spark broadcasts the small set of ids, so only the matching register rows are shuffled.
        interventions = interventions.join(
            df.select("intervention_id"), "intervention_id", "left_semi"
        )
    return lookup_join(
        df, partition_jobs_by_id(interventions, *cols), job_key(df), "inner"
    )
