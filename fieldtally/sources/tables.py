"""Readers for the input tables, each stored as ``NAME.parquet`` in the data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from fieldtally import schemas
from fieldtally.sources import files

INPUT_TABLES = {
    "invoices": schemas.INVOICE,
    "interventions": schemas.INTERVENTION,
    "subcontractors": schemas.SUBCONTRACTOR,
    "contract_renewals": schemas.CONTRACT_RENEWAL,
    "intervention_types": schemas.INTERVENTION_TYPE,
    "invoice_messages": schemas.MESSAGE,
    "intervention_messages": schemas.MESSAGE,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables, in the order of ``names``."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream that picks up both existing and new files."""
    return files.stream_files(spark, table_path(data_dir, name), INPUT_TABLES[name])


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that lets the optimizer eliminate the joins and unions that use it."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).limit(0)
