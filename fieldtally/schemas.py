"""Schemas of the input, data lake and serving tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
DOUBLE = DoubleType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def make_schema(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``fields``, which are added as nullable."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def double_field_names(schema: StructType) -> list[str]:
    """Return the names of the ``DoubleType`` fields in ``schema``."""
    return [field.name for field in schema if field.dataType == DOUBLE]


INVOICE = make_schema(
    invoice_id=STRING,
    intervention_id=STRING,
    subcontractor_id=STRING,
    billed_amount=DOUBLE,
    expected_amount=DOUBLE,
    billed_duration=DOUBLE,
    real_duration=DOUBLE,
    rate_applied=DOUBLE,
    contract_rate=DOUBLE,
    billing_date=STRING,
    anomaly_type=STRING,
)
INVOICE_IDS = ("invoice_id", "intervention_id", "subcontractor_id")
HOURS_AND_RATES = ("billed_duration", "real_duration", "rate_applied", "contract_rate")

# Possible values of anomaly_type on a labelled invoice.
ANOMALY_TYPES = ("overbilling", "wrong_rate", "duplicate")

SCORED_INVOICE = make_schema(
    INVOICE, is_overbilling=BOOLEAN, is_wrong_rate=BOOLEAN, anomaly_score=DOUBLE
)

INTERVENTION = make_schema(
    intervention_id=STRING,
    subcontractor_id=STRING,
    technician_id=STRING,
    intervention_type=STRING,
    start_time=STRING,
    end_time=STRING,
    real_duration=DOUBLE,
    location=STRING,
    status=STRING,
)
SUBCONTRACTOR = make_schema(
    subcontractor_id=STRING,
    name=STRING,
    contract_rate=DOUBLE,
    zone=STRING,
    contract_start_date=STRING,
)
CONTRACT_RENEWAL = make_schema(
    renewal_id=LONG,
    subcontractor_id=STRING,
    contract_rate=DOUBLE,
    contract_start_date=STRING,
)
INTERVENTION_TYPE = make_schema(
    intervention_type=STRING, min_hours=DOUBLE, max_hours=DOUBLE
)

# Partition and offset uniquely identify a message within its topic.
MESSAGE_POSITION = make_schema(msg_partition=LONG, msg_offset=LONG)
MESSAGE = make_schema(MESSAGE_POSITION, received_at=TIMESTAMP_NTZ, value=BinaryType())

PAYMENT = make_schema(
    run_no=IntegerType(),
    **dict.fromkeys(INVOICE_IDS, STRING),
    owed_cents=LONG,
    paid_cents=LONG
)

SUBCONTRACTOR_KPIS = make_schema(
    subcontractor_id=STRING,
    total_invoices=LONG,
    total_billed=DOUBLE,
    total_expected=DOUBLE,
    avg_anomaly_score=DOUBLE,
    anomaly_count=LONG,
    overbilling_count=LONG,
    wrong_rate_count=LONG,
)
DUPLICATE_INVOICES = make_schema(
    intervention_id=STRING,
    invoice_count=LONG,
    subcontractor_ids=STRING,
    total_billed=DOUBLE,
)
