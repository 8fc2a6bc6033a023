"""Data quality checks for invoices with missing or invalid values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, least, when

from fieldtally.functions.columns import all_of, with_computed_columns
from fieldtally.functions.numbers import are_valid_numbers
from fieldtally.functions.text import is_well_formed
from fieldtally.functions.times import parse_timestamp
from fieldtally.schemas import ANOMALY_TYPES, INVOICE, INVOICE_IDS, double_field_names
from fieldtally.sources.scratch import scratch_folder
from fieldtally.sources.tables import read_table
from fieldtally.sources.versions import Versions


def with_validation_errors(invoices: DataFrame) -> DataFrame:
    """Add a ``problems`` column with a comma-separated list of failed checks, empty for valid invoices."""
    numeric_cols = double_field_names(INVOICE)
    error_conditions = {
        "bad_id": ~all_of(map(is_well_formed, INVOICE_IDS)),
        "bad_number": ~are_valid_numbers(*numeric_cols),
        "not_positive": least(
            *[when(are_valid_numbers(name), col(name)) for name in numeric_cols]
        )
        <= 0,
        "bad_date": parse_timestamp("billing_date").isNull(),
        "bad_label": ~col("anomaly_type").isin(*ANOMALY_TYPES),
    }
    errors = [when(condition, name) for name, condition in error_conditions.items()]
    return with_computed_columns(invoices, problems=concat_ws(",", *errors))


def quarantine_invalid_invoices(invoices: DataFrame, output: Versions) -> None:
    """Write valid invoices to the ``clean`` table and invalid ones, with their errors, to ``quarantine``."""
    validated = with_validation_errors(invoices)
    is_valid = col("problems") == ""
    output.write(
        {
            "clean": validated.filter(is_valid).drop("problems"),
            "quarantine": validated.filter(~is_valid),
        }
    )


def validate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the input invoices and return the quarantined rows with their errors."""
    output = Versions(spark, scratch_folder(spark))
    quarantine_invalid_invoices(read_table(spark, data_dir, "invoices"), output)
    return output.read("quarantine")
