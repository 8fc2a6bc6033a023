"""Contract rate history and invoice checks against the rate in effect on the work date.

Windows are partitioned by subcontractor, but run only after rows are reduced to one per calendar day.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    lag,
    last,
    lead,
    lit,
    when,
)

from fieldtally.functions.columns import all_not_null, is_true
from fieldtally.functions.numbers import are_valid_numbers
from fieldtally.functions.rules import DEFAULT_THRESHOLDS, Rules
from fieldtally.functions.times import parse_date, parse_timestamp_day
from fieldtally.operators.joins import lookup_join
from fieldtally.operators.merging import Combiner, keep_first, merge_into
from fieldtally.plans.register import job_key, partition_jobs_by_id
from fieldtally.schemas import (
    LONG,
    DATE,
    HOURS_AND_RATES,
    INVOICE_IDS,
    DOUBLE,
    STRING,
    make_schema,
)
from fieldtally.sources.incremental import IncrementalTable
from fieldtally.sources.scratch import materialize, scratch_folder
from fieldtally.sources.tables import read_tables

_RATE_VERSION_SCHEMA = make_schema(
    subcontractor_id=STRING, valid_from=DATE, contract_rate=DOUBLE, renewal_id=LONG
)
_RATE_PERIOD_SCHEMA = make_schema(
    subcontractor_id=STRING, valid_from=DATE, valid_to=DATE, contract_rate=DOUBLE
)
_RATE_VERSION_KEY = ["subcontractor_id", "valid_from"]


def _versions(contracts: DataFrame) -> DataFrame:
    """Return initial contracts or renewals that have a subcontractor id, a valid rate and a valid date."""
    renewal_id = col("renewal_id") if "renewal_id" in contracts.columns else lit(None)
    return contracts.select(
        "subcontractor_id",
        parse_date("contract_start_date").alias("valid_from"),
        "contract_rate",
        renewal_id.cast("long").alias("renewal_id"),
    ).filter(all_not_null(*_RATE_VERSION_KEY) & are_valid_numbers("contract_rate"))


def _keep_latest_renewal() -> Combiner:
    return keep_first(desc_nulls_last("renewal_id"))


def _periods(versions: DataFrame) -> DataFrame:
    window = Window.partitionBy("subcontractor_id").orderBy("valid_from")
    return (
        versions.withColumn("previous_rate", lag("contract_rate").over(window))
        .filter(~col("contract_rate").eqNullSafe(col("previous_rate")))
        .withColumn("valid_to", lead("valid_from").over(window))
        .select(_RATE_PERIOD_SCHEMA.names)
    )


class RateHistory:
    """SCD Type 2 history of subcontractor rates, with ``valid_from`` inclusive and ``valid_to`` exclusive.

    The latest version for each start date is stored alongside the periods, because a renewal that
    initially left the rate unchanged can start a new period if a backdated one is inserted before it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._versions = IncrementalTable(
            spark, f"{path}/versions", _RATE_VERSION_SCHEMA, _RATE_VERSION_KEY
        )
        self._periods = IncrementalTable(
            spark, f"{path}/periods", _RATE_PERIOD_SCHEMA, _RATE_VERSION_KEY
        )

    def merge(self, contracts: DataFrame) -> None:
        """Upsert initial contracts or renewals and rebuild the periods of the affected subcontractors.

        For the same start date, the highest renewal id takes precedence, and any renewal overrides
        the initial contract.
        """
        new_versions = _versions(contracts)
        merge_into(self._versions, new_versions, _keep_latest_renewal())
        affected_ids = new_versions.select("subcontractor_id").distinct()
        versions, stale_periods = (
            table.read().join(affected_ids, "subcontractor_id", "left_semi")
            for table in (self._versions, self._periods)
        )
        self._periods.upsert(_periods(versions), remove=stale_periods)

    def read(self) -> DataFrame:
        """Return the rate periods, which are contiguous and non-overlapping for each subcontractor."""
        return self._periods.read()


def contract_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge renewals into the initial contracts and return the resulting rate periods."""
    history = RateHistory(spark, scratch_folder(spark))
    for contracts in read_tables(
        spark, data_dir, "subcontractors", "contract_renewals"
    ):
        history.merge(contracts)
    return history.read()


def get_effective_rates(
    work_days: DataFrame, subcontractors: DataFrame, renewals: DataFrame
) -> DataFrame:
    """Return ``rate_in_force`` for each distinct ``subcontractor_id`` and ``work_date`` with a rate in effect."""
    versions = _keep_latest_renewal()(
        _versions(subcontractors).unionByName(_versions(renewals)), _RATE_VERSION_KEY
    )
    rate_changes = versions.select(
        "subcontractor_id", col("valid_from").alias("work_date"), "contract_rate"
    )
    lookup_keys = work_days.select("subcontractor_id", "work_date").distinct()
    as_of_window = Window.partitionBy("subcontractor_id").orderBy("work_date")
    return (
        lookup_keys.unionByName(rate_changes, allowMissingColumns=True)
        .withColumn(
            "rate_in_force", last("contract_rate", ignorenulls=True).over(as_of_window)
        )
        .filter("contract_rate IS NULL AND rate_in_force IS NOT NULL")
        .drop("contract_rate")
    )


def audit_rates(
    invoices: DataFrame,
    interventions: DataFrame,
    subcontractors: DataFrame,
    renewals: DataFrame,
    rules: Rules = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return invoices whose rate is too high for the contract in effect on the job's start date.

    ``caught_by_rule`` indicates whether the rule also flags the invoice using its self-reported contract rate.
    """
    dated_jobs = partition_jobs_by_id(
        interventions.withColumn("work_date", parse_timestamp_day("start_time")),
        "work_date",
    )
    invoice_rates = invoices.filter(
        all_not_null("subcontractor_id") & are_valid_numbers("rate_applied")
    ).select(
        *INVOICE_IDS,
        "rate_applied",
        is_true(rules.wrong_rate()).alias("caught_by_rule"),
    )
    dated_invoices = materialize(
        lookup_join(
            invoice_rates,
            dated_jobs.filter(all_not_null("work_date")),
            job_key(invoices),
            "inner",
        )
    )
    return (
        lookup_join(
            dated_invoices,
            get_effective_rates(dated_invoices, subcontractors, renewals),
            ["subcontractor_id", "work_date"],
            "inner",
        )
        .filter(rules.wrong_rate(agreed="rate_in_force"))
        .select(
            *INVOICE_IDS, "work_date", "rate_applied", "rate_in_force", "caught_by_rule"
        )
    )


def contract_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input invoices that overcharge relative to the effective contract rate."""
    tables = read_tables(
        spark,
        data_dir,
        "invoices",
        "interventions",
        "subcontractors",
        "contract_renewals",
    )
    return audit_rates(*tables)


def verify_scores(
    invoices: DataFrame,
    interventions: DataFrame,
    subcontractors: DataFrame,
    renewals: DataFrame,
    rules: Rules = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute each subcontractor's mean anomaly score from both self-reported and verified values.

    The rules rely on the actual hours and contract rate reported on the invoice, so overstating them
    hides an anomaly. The verified score uses the job register's hours and the effective rate instead,
    falling back to the reported value when no valid reference record exists.
    """
    work_date = parse_timestamp_day("start_time").alias("work_date")
    job_hours = when(are_valid_numbers("real_duration"), col("real_duration")).alias(
        "job_hours"
    )
    score_inputs = invoices.select(
        "intervention_id", "subcontractor_id", *HOURS_AND_RATES
    )
    with_jobs = lookup_join(
        score_inputs,
        partition_jobs_by_id(interventions, work_date, job_hours),
        job_key(invoices),
    )
    dated_invoices = materialize(with_jobs.drop("intervention_id"))

    stated_score = col("stated")
    verified_score = rules.anomaly_score()
    return (
        lookup_join(
            dated_invoices,
            get_effective_rates(dated_invoices, subcontractors, renewals),
            ["subcontractor_id", "work_date"],
        )
        .withColumn("stated", rules.anomaly_score())
        .withColumn("real_duration", coalesce("job_hours", "real_duration"))
        .withColumn("contract_rate", coalesce("rate_in_force", "contract_rate"))
        .groupBy("subcontractor_id")
        .agg(
            count("*").alias("records"),
            count_if(all_not_null("job_hours", "rate_in_force")).alias(
                "verified_records"
            ),
            avg(stated_score).alias("stated_score"),
            avg(verified_score).alias("verified_score"),
            count_if((stated_score == 0) & (verified_score > 0)).alias(
                "hidden_anomalies"
            ),
            count_if((stated_score > 0) & (verified_score == 0)).alias("false_alarms"),
        )
    )


def verified_subcontractor_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore each subcontractor using the job register's hours and the effective contract rates."""
    tables = read_tables(
        spark,
        data_dir,
        "invoices",
        "interventions",
        "subcontractors",
        "contract_renewals",
    )
    return verify_scores(*tables)
