"""Audit the invoices of field-work subcontractors on Apache Spark.

A TOPIC is kafka://HOST:PORT[,HOST:PORT]/NAME or a folder of message files. A SERVING target is a
JDBC URL or a folder. DATA is a folder of input tables named NAME.parquet.
"""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fieldtally.catalog import discover_queries, parse_arguments
from fieldtally.functions.payloads import decode
from fieldtally.functions.rules import DEFAULT_THRESHOLDS, Rules
from fieldtally.models.overcharging import OverchargeModel, OverchargeProbabilities
from fieldtally.plans.audit import run_audit
from fieldtally.plans.invoicing import replay_history
from fieldtally.plans.kpis import KpiStore
from fieldtally.plans.lake_upkeep import backfill, compact, count_by_flags, reconcile
from fieldtally.plans.ledgers import InvoiceLedger, JobRegister
from fieldtally.plans.payments import run_payments
from fieldtally.plans.quality import quarantine_invalid_invoices
from fieldtally.plans.rates import RateHistory
from fieldtally.plans.reports import PANELS
from fieldtally.plans.settlement import PaymentLedger
from fieldtally.schemas import INVOICE, MESSAGE
from fieldtally.session import build_session
from fieldtally.sources.lake import Lake, open_lake
from fieldtally.sources.serving import JdbcServing, ParquetServing, Serving
from fieldtally.sources.tables import read_table, read_tables
from fieldtally.sources.topics import FolderTopic, KafkaTopic, Topic
from fieldtally.sources.versions import Versions
from fieldtally.streaming.alerts import ContractAlerts, DuplicateAlerts, RiskAlerts
from fieldtally.streaming.archiving import start_archiving
from fieldtally.streaming.jobs import LandedJobs, start_drafting
from fieldtally.streaming.matching import JobMatches
from fieldtally.streaming.runs import StreamRun
from fieldtally.streaming.scoring import Quarantine, start_scoring, start_scoring_once
from fieldtally.streaming.sequences import AnomalyStreaks, SubmissionBursts
from fieldtally.streaming.totals import DailyTotals, HeavyBillers, RunningKpis

# The tables that a stream keeps current, each with the inputs that starting it takes.
LIVE_TABLES = {
    "landed-jobs": (LandedJobs, ["job_topic"]),
    "quarantine": (Quarantine, ["invoice_topic", "lake"]),
    "running-kpis": (RunningKpis, ["invoice_topic"]),
    "daily-totals": (DailyTotals, ["invoice_topic", "subcontractors"]),
    "heavy-billers": (HeavyBillers, ["invoice_topic"]),
    "contract-alerts": (ContractAlerts, ["invoice_topic", "subcontractors"]),
    "risk-alerts": (RiskAlerts, ["invoice_topic"]),
    "duplicate-alerts": (DuplicateAlerts, ["invoice_topic", "invoices"]),
    "bursts": (SubmissionBursts, ["invoice_topic"]),
    "streaks": (AnomalyStreaks, ["invoice_topic"]),
    "job-matches": (JobMatches, ["invoice_topic", "job_topic"]),
    "probabilities": (OverchargeProbabilities, ["invoice_topic", "model"]),
}
MERGED_TABLES = {
    "ledger": InvoiceLedger,
    "register": JobRegister,
    "rates": RateHistory,
    "kpis": KpiStore,
}
STORED_TABLES = (
    {name: table for name, (table, _) in LIVE_TABLES.items()}
    | MERGED_TABLES
    | {"payments": PaymentLedger}
)

_OPTIONS = {
    "data": {"help": "folder of input tables"},
    "lake": {"help": "folder of the scored lake"},
    "into": {"help": "folder to write to"},
    "serving": {"help": "JDBC URL or folder of the serving tables"},
    "state": {"help": "folder in which the table is kept"},
    "input": {"help": "Parquet rows or raw topic messages to merge"},
    "batch": {"help": "name of the input, so that it is counted once"},
    "model": {"help": "folder of the saved overcharge model"},
    "output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "rows": {"help": "rows to show", "type": int, "default": 50},
    "run_at": {
        "help": "ISO time to stamp on the tables (default: now)",
        "type": datetime.fromisoformat,
    },
    "period": {
        "help": "first and last billing day to cover",
        "type": date.fromisoformat,
        "nargs": 2,
    },
    "hours_factor": {
        "help": "tolerance of the hours rule",
        "type": float,
        "default": DEFAULT_THRESHOLDS.hours_factor,
    },
    "rate_factor": {
        "help": "tolerance of the rate rule",
        "type": float,
        "default": DEFAULT_THRESHOLDS.rate_factor,
    },
    "invoice_topic": {"help": "TOPIC of invoice messages"},
    "job_topic": {"help": "TOPIC of job messages"},
    "checkpoint": {"help": "folder for the stream's saved progress"},
    "drain": {
        "help": "stop once the waiting messages are handled",
        "action": "store_true",
    },
    "interval": {"help": "time between micro-batches", "default": StreamRun.interval},
    "starting_offsets": {
        "help": "where a first start begins",
        "choices": ["latest", "earliest"],
        "default": "latest",
    },
    "fail_on_data_loss": {
        "help": "fail if unread messages have expired",
        "action": "store_true",
    },
    "batch_limit": {
        "help": "most messages (broker) or files (folder) per micro-batch",
        "type": int,
    },
    "drop_redeliveries": {
        "help": "store equal invoices only once",
        "action": "store_true",
    },
    "forget_after": {
        "help": "bound the state of --drop-redeliveries, such as '30 days'"
    },
    "keep_origin": {
        "help": "the lake has each message's partition and offset",
        "action": "store_true",
    },
    "plain": {
        "help": "start a lake that any Parquet reader sees whole",
        "action": "store_true",
    },
    "run_no": {
        "help": "number of the payment run, so that it is entered once",
        "type": int,
    },
    "connection_file": {
        "help": "file of NAME=VALUE lines with Kafka or JDBC options, such as credentials"
    },
    "set": {
        "help": "a parameter of the query",
        "metavar": "NAME=VALUE",
        "action": "append",
    },
    "conf": {
        "help": "Spark setting, if not run by spark-submit",
        "metavar": "NAME=VALUE",
        "action": "append",
    },
}
_RULE_OPTIONS = ["hours_factor", "rate_factor"]
_OUTPUT_OPTIONS = ["output", "rows"]
_LAYOUT_OPTIONS = ["keep_origin", "plain"]
_STREAM_OPTIONS = [
    "drain",
    "interval",
    "starting_offsets",
    "fail_on_data_loss",
    "batch_limit",
    "connection_file",
]

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def _to_cli_flag(option: str) -> str:
    return "--" + option.replace("_", "-")


def _require_option(args: Namespace, option: str) -> str:
    value = getattr(args, option)
    if value is None:
        raise SystemExit(f"{args.name} needs {_to_cli_flag(option)}")
    return value


def _parse_key_values(lines: Sequence[str]) -> dict[str, str]:
    pairs = [
        line.partition("=")
        for line in lines
        if line.strip() and not line.startswith("#")
    ]
    return {name.strip(): value.strip() for name, _, value in pairs}


def _connection_options(args: Namespace) -> dict[str, str]:
    return _parse_key_values(
        Path(args.connection_file).read_text().splitlines()
        if args.connection_file
        else []
    )


def open_topic(location: str, args: Namespace) -> Topic:
    """The broker or folder topic at ``location``, read as the stream options say."""
    reading = (args.starting_offsets, args.fail_on_data_loss, args.batch_limit)
    if not location.startswith("kafka://"):
        return FolderTopic(location, *reading)
    servers, _, name = location.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise SystemExit(f"{location} is not of the form kafka://HOST:PORT/NAME")
    return KafkaTopic(servers, name, *reading, _connection_options(args))


def _open_serving_store(spark: SparkSession, args: Namespace) -> Serving:
    if args.serving.startswith("jdbc:"):
        return JdbcServing(spark, args.serving, _connection_options(args))
    return ParquetServing(spark, args.serving)


def _open_lake_from_args(spark: SparkSession, args: Namespace) -> Lake:
    return open_lake(spark, _require_option(args, "lake"), args.keep_origin, args.plain)


def _rules(args: Namespace) -> Rules:
    return Rules(args.hours_factor, args.rate_factor)


def _build_stream_run(args: Namespace) -> StreamRun:
    return StreamRun(args.checkpoint, args.drain, args.interval)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score the invoice topic into the lake."""
    start = (
        partial(start_scoring_once, forget_after=args.forget_after)
        if args.drop_redeliveries
        else start_scoring
    )
    start(
        open_topic(args.invoice_topic, args),
        _open_lake_from_args(spark, args),
        _build_stream_run(args),
        _rules(args),
    ).awaitTermination()


def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace both serving tables from the whole lake, or those of one period."""
    return run_audit(
        _open_lake_from_args(spark, args),
        _open_serving_store(spark, args),
        args.run_at,
        args.period,
    )


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer a dashboard panel from the serving tables."""
    serving = _open_serving_store(spark, args)
    return PANELS[args.name](
        serving.for_period(args.period) if args.period else serving
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Score the stored invoices and make them the lake's history."""
    backfill(
        read_table(spark, args.data, "invoices"),
        _open_lake_from_args(spark, args),
        _rules(args),
    )


def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rewrite the lake into another with few large files per billing day."""
    return compact(
        _open_lake_from_args(spark, args), open_lake(spark, args.into, args.keep_origin)
    )


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Add the lake's newly streamed rows to another lake, as large files per billing day."""
    archive = open_lake(spark, args.into, args.keep_origin)
    start_archiving(
        _open_lake_from_args(spark, args),
        archive,
        StreamRun(args.checkpoint, drain=True),
    ).awaitTermination()


def _census(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check the lake's columns and count its committed rows by flag."""
    return count_by_flags(_open_lake_from_args(spark, args).snapshot(args.period))


def _manifest(spark: SparkSession, args: Namespace) -> None:
    """List the Parquet files that make up the lake, for other engines to read."""
    print(*_open_lake_from_args(spark, args).manifest(), sep="\n")


def _reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare a lake that keeps its rows' origin with the invoice topic."""
    lake = Lake(spark, args.lake, keep_origin=True)
    return reconcile(open_topic(args.invoice_topic, args).read(spark), lake.snapshot())


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Send the stored jobs and invoices to their topics."""
    topics = {
        "interventions": open_topic(args.job_topic, args),
        "invoices": open_topic(args.invoice_topic, args),
    }
    replay_history(spark, args.data, topics)


def _draft(spark: SparkSession, args: Namespace) -> None:
    """Turn the job topic into correctly priced invoice messages."""
    jobs = open_topic(args.job_topic, args)
    invoices = open_topic(args.invoice_topic, args)
    start_drafting(
        jobs,
        read_table(spark, args.data, "subcontractors"),
        invoices,
        _build_stream_run(args),
    ).awaitTermination()


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Split the stored invoices into a clean table and a quarantine."""
    quarantine_invalid_invoices(
        read_table(spark, args.data, "invoices"), Versions(spark, args.into)
    )


def _pay(spark: SparkSession, args: Namespace) -> None:
    """Write the lists of invoices to pay and to withhold."""
    run_payments(
        *read_tables(spark, args.data, "invoices", "interventions"),
        Versions(spark, args.into),
        _rules(args),
    )


def _settle(spark: SparkSession, args: Namespace) -> None:
    """Enter in the payment ledger what is newly owed, and what is to be reclaimed."""
    ledger = PaymentLedger(spark, args.state, _rules(args))
    ledger.settle(
        args.run_no, *read_tables(spark, args.data, "invoices", "interventions")
    )


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Replay the quarantined messages whose meaning is plain into the lake."""
    Quarantine(spark, args.state, _rules(args)).replay(
        _open_lake_from_args(spark, args)
    )


def _train(spark: SparkSession, args: Namespace) -> None:
    """Fit and save the overcharge model on the stored invoices."""
    OverchargeModel(spark, args.model).train(read_table(spark, args.data, "invoices"))


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Keep a live table current from the topics."""

    def open_input(name: str) -> object:
        if name.endswith("_topic"):
            return open_topic(_require_option(args, name), args)
        if name == "lake":
            return _open_lake_from_args(spark, args)
        if name == "model":
            return OverchargeModel(spark, _require_option(args, name))
        return read_table(spark, _require_option(args, "data"), name)

    table, inputs = LIVE_TABLES[args.name]
    options = (
        {"rules": _rules(args)}
        if "rules" in inspect.signature(table).parameters
        else {}
    )
    table(spark, args.state, **options).start(
        *map(open_input, inputs), _build_stream_run(args)
    ).awaitTermination()


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a delivery into the invoice ledger, the job register, the rate history or the KPIs."""
    table = MERGED_TABLES[args.name](spark, args.state)
    rows = spark.read.parquet(args.input)
    are_messages = set(rows.columns) == set(MESSAGE.names)
    invoices = decode(rows, INVOICE) if are_messages else rows
    if args.name == "kpis":
        table.add(_rules(args).score(invoices), _require_option(args, "batch"))
    elif args.name == "register" and not are_messages:
        table.load(rows)
    else:
        table.merge(invoices if args.name == "ledger" else rows)


def _show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a live or merged table, or the payment ledger."""
    return STORED_TABLES[args.name](spark, args.state).read()


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query over the input tables."""
    query = discover_queries()[args.name]
    try:
        arguments = parse_arguments(query, _parse_key_values(args.set or []))
    except ValueError as error:
        raise SystemExit(str(error)) from None
    return query(spark, args.data, **arguments)


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands."""
    layout = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "fieldtally", description=__doc__, formatter_class=layout
    )
    parser.set_defaults(
        starting_offsets="latest", fail_on_data_loss=False, batch_limit=None
    )
    parser.set_defaults(keep_origin=False, plain=False)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        run: Command,
        required: Sequence[str],
        optional: Sequence[str] = (),
        names: dict | None = None,
    ) -> None:
        listing = [
            f"  {name:30}{inspect.getdoc(item).splitlines()[0]}"
            for name, item in (names or {}).items()
        ]
        command = commands.add_parser(
            run.__name__.lstrip("_"),
            help=run.__doc__,
            description=run.__doc__,
            epilog="\n".join(listing),
            formatter_class=layout,
        )
        command.set_defaults(command=run)
        if names:
            command.add_argument(
                "name",
                choices=list(names),
                metavar="NAME",
                help="one of those listed below",
            )
        for option in (*required, *optional, "conf"):
            command.add_argument(
                _to_cli_flag(option), required=option in required, **_OPTIONS[option]
            )

    live = {name: table for name, (table, _) in LIVE_TABLES.items()}
    scoring = [*_STREAM_OPTIONS, *_RULE_OPTIONS]
    live_inputs = ["invoice_topic", "job_topic", "data", "lake", "model"]
    add(
        _score,
        ["invoice_topic", "lake", "checkpoint"],
        [*scoring, "drop_redeliveries", "forget_after", *_LAYOUT_OPTIONS],
    )
    add(
        _audit,
        ["lake", "serving"],
        ["run_at", "period", "keep_origin", "connection_file", *_OUTPUT_OPTIONS],
    )
    add(_report, ["serving"], ["period", "connection_file", *_OUTPUT_OPTIONS], PANELS)
    add(_backfill, ["data", "lake"], [*_RULE_OPTIONS, *_LAYOUT_OPTIONS])
    add(_compact, ["lake", "into"], ["keep_origin", *_OUTPUT_OPTIONS])
    add(_archive, ["lake", "into", "checkpoint"], ["keep_origin"])
    add(_census, ["lake"], ["period", "keep_origin", *_OUTPUT_OPTIONS])
    add(_manifest, ["lake"], ["keep_origin"])
    add(_reconcile, ["invoice_topic", "lake"], ["connection_file", *_OUTPUT_OPTIONS])
    add(_replay, ["data", "job_topic", "invoice_topic"], ["connection_file"])
    add(_draft, ["job_topic", "data", "invoice_topic", "checkpoint"], _STREAM_OPTIONS)
    add(_validate, ["data", "into"])
    add(_pay, ["data", "into"], _RULE_OPTIONS)
    add(_settle, ["data", "state", "run_no"], _RULE_OPTIONS)
    add(_repair, ["state", "lake"], [*_RULE_OPTIONS, "keep_origin"])
    add(_train, ["data", "model"])
    add(
        _follow,
        ["state", "checkpoint"],
        [*live_inputs, *scoring, *_LAYOUT_OPTIONS],
        live,
    )
    add(_merge, ["state", "input"], ["batch", *_RULE_OPTIONS], MERGED_TABLES)
    add(_show, ["state"], _OUTPUT_OPTIONS, STORED_TABLES)
    add(_query, ["data"], ["set", *_OUTPUT_OPTIONS], discover_queries())
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show or write its result if it has one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("fieldtally").setLevel(logging.INFO)
    spark = build_session(
        f"fieldtally{args.command.__name__}", _parse_key_values(args.conf or [])
    )
    result = args.command(spark, args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        ordered = (
            result.orderBy("sort_position")
            if "sort_position" in result.columns
            else result
        )
        ordered.show(args.rows, truncate=False)
