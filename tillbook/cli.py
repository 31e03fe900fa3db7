"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from argparse import Namespace
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillbook.catalogue import QUERIES, STREAMS
from tillbook.operators.counting import CountMismatch
from tillbook.plans import (
    cleaning,
    delivery,
    history,
    model,
    product_rulings,
    publishing,
    quantity_ruling,
    repair,
    staging,
    updates,
    validation,
)
from tillbook.plans.full_run import STAGES, FullRun
from tillbook.plans.refresh import RevenueReports
from tillbook.schema import (
    ENTITIES,
    MODEL_TABLES,
    PRODUCTS,
    RULING_SCHEMA,
    STAGING_TABLES,
    Period,
    SchemaMismatch,
)
from tillbook.session import build_session
from tillbook.sources.csv_files import clean_path, read_typed_csv
from tillbook.sources.lines import read_lines
from tillbook.sources.scratch import job_scratch
from tillbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], DataFrame | None]
_DATA_ERRORS = (
    FileNotFoundError,
    SchemaMismatch,
    CountMismatch,
    model.RuleViolation,
    validation.InvalidModel,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return exit code 1 if the data is missing or fails validation."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session()
    try:
        with job_scratch(spark):
            _save_or_show(args.command(spark, args), args)
    except _DATA_ERRORS as exc:
        log.error("%s: %s", type(exc).__name__, exc)
        return 1
    return 0


def _save_or_show(result_df: DataFrame | None, args: Namespace) -> None:
    if result_df is None:
        return
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=False)


def _run(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run the pipeline from CSV exports to the store report, resuming any incomplete run."""
    pipeline = FullRun(
        args.raw_dir, _warehouse(spark, args), args.window, args.multiline
    )
    pipeline.run(args.stop_after, args.redo_from)
    return pipeline.store_revenue() if args.stop_after == STAGES[-1] else None


def _clean(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean the three CSV exports and show the audit log."""
    cleaning.clean_exports(spark, args.raw_dir, args.clean_dir, args.multiline)
    return cleaning.read_audit_log(spark, args.clean_dir)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the staging tables from the cleaned files."""
    warehouse = _warehouse(spark, args)
    for entity in ENTITIES:
        staging.load_clean_files(warehouse, clean_path(args.clean_dir, entity), entity)


def _stage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the staged sales from a folder of raw sales files and show per-file counts."""
    warehouse = _warehouse(spark, args)
    delivery.stage_sales_delivery(warehouse, args.inbox)
    return warehouse.audited("delivery_ledger").orderBy("file_path")


def _build(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the model from staging."""
    warehouse = _warehouse(spark, args, STAGING_TABLES)
    model.build_model(warehouse, warehouse.read_staging(), args.strict)


def _update(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally load the staged period into the model."""
    warehouse = _warehouse(spark, args, STAGING_TABLES)
    return updates.update_model(warehouse, warehouse.read_staging(), args.load)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert late, resent or corrected raw sales files into the fact table."""
    lines_df = read_lines(spark, args.files)
    updates.merge_exports(_warehouse(spark, args, MODEL_TABLES), lines_df, args.load)


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge raw sales files, update the stored revenue reports and show what changed."""
    reports = RevenueReports(_warehouse(spark, args, MODEL_TABLES))
    return reports.refresh(read_lines(spark, args.files), args.load)


def _history(spark: SparkSession, args: Namespace) -> None:
    """Apply the staged inventory snapshot to the product name, category and supplier history."""
    warehouse = _warehouse(spark, args, [PRODUCTS.staging_table])
    history.apply_inventory_snapshot(
        warehouse, warehouse.staged(PRODUCTS), args.count_no
    )


def _repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Restore missing products from cleaned inventory files and rebuild the model."""
    lines_df = read_lines(spark, args.files)
    lines_df = lines_df.withColumn("target_table", lit(PRODUCTS.staging_table))
    return repair.repair_and_rebuild_model(
        _warehouse(spark, args, STAGING_TABLES), lines_df
    )


def _rule_quantities(spark: SparkSession, args: Namespace) -> None:
    """Resolve the flagged sales as returns or data entry errors."""
    warehouse = _warehouse(spark, args, MODEL_TABLES)
    quantity_ruling.apply_negative_quantity_ruling(warehouse, args.ruling)


def _rule_products(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply product rulings from CSV files and rebuild the model."""
    warehouse = _warehouse(spark, args, STAGING_TABLES)
    rulings_df = read_typed_csv(spark, args.files, RULING_SCHEMA)
    return product_rulings.apply_product_rulings(
        warehouse, warehouse.read_staging(), rulings_df
    )


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Validate the stored model's keys and dates."""
    validation.validate_warehouse(_warehouse(spark, args, MODEL_TABLES), args.window)


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the six client reports and show their manifest."""
    stored_model = _warehouse(spark, args, MODEL_TABLES).read_model()
    return publishing.publish_client_reports(stored_model, args.out_dir)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table as files arrive in a folder."""
    stream_cls = STREAMS[args.stream]
    stream = stream_cls(_warehouse(spark, args, stream_cls.reads), args.inbox)
    stream.start(
        args.catch_up_only, args.max_files, csv=args.csv, every=args.every
    ).awaitTermination()


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL over the staging and model tables."""
    _warehouse(spark, args).register_views()
    return spark.sql(args.statement)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named check, report or analysis."""
    return QUERIES[args.query](spark, args.data_dir)


def _warehouse(
    spark: SparkSession, args: Namespace, required: Iterable[str] = ()
) -> Warehouse:
    """Open the warehouse and check required tables, so a mistyped path isn't read as empty."""
    warehouse = Warehouse(spark, args.warehouse)
    if missing := [name for name in required if warehouse.find_table(name) is None]:
        raise FileNotFoundError(f"{args.warehouse} has no {', '.join(missing)}")
    return warehouse


def _parse_period(text: str) -> Period:
    start, _, end = text.partition("..")
    return Period(dt.date.fromisoformat(start), dt.date.fromisoformat(end))


_ARGUMENTS = {
    "raw_dir": {"help": "folder with the store, inventory and sales exports"},
    "clean_dir": {"help": "folder of the clean files"},
    "warehouse": {"help": "root folder of the warehouse"},
    "data_dir": {
        "help": "a warehouse, or a folder of CSV exports or of Parquet tables"
    },
    "out_dir": {"help": "folder of the reports"},
    "inbox": {"help": "folder in which the files arrive"},
    "files": {"help": "a CSV file, a folder of them or a glob"},
    "load": {"help": "name of this load in the quarantine, such as 2025-12"},
    "count_no": {
        "type": int,
        "help": "number of this stock count, higher than all before",
    },
    "statement": {"help": "a query such as 'SELECT count(*) FROM fact_sales'"},
    "ruling": {"choices": quantity_ruling.RULINGS},
    "stream": {"choices": STREAMS},
    "query": {"choices": QUERIES, "metavar": "query", "help": "one of %(choices)s"},
    "--window": {
        "type": _parse_period,
        "metavar": "FIRST..LAST",
        "help": "days on which sales are due",
    },
    "--stop-after": {"choices": STAGES, "default": STAGES[-1]},
    "--redo-from": {
        "choices": STAGES,
        "help": "do this stage again even if it finished",
    },
    "--multiline": {
        "action": "store_true",
        "help": "quoted fields may hold line breaks",
    },
    "--strict": {"action": "store_true", "help": "fail instead of quarantining rows"},
    "--catch-up-only": {
        "action": "store_true",
        "help": "end once the waiting files are done",
    },
    "--csv": {
        "action": "store_true",
        "help": "the files are raw CSV exports, not Parquet",
    },
    "--every": {"default": "1 minute", "help": "how often to look for new files"},
    "--max-files": {"type": int, "help": "most files per batch"},
}
_COMMANDS: dict[str, tuple[Command, str]] = {
    "run": (_run, "raw_dir warehouse --window --stop-after --redo-from --multiline"),
    "clean": (_clean, "raw_dir clean_dir --multiline"),
    "load": (_load, "clean_dir warehouse"),
    "stage": (_stage, "inbox warehouse"),
    "build": (_build, "warehouse --strict"),
    "update": (_update, "warehouse load"),
    "merge": (_merge, "files warehouse load"),
    "refresh": (_refresh, "files warehouse load"),
    "history": (_history, "warehouse count_no"),
    "repair": (_repair, "files warehouse"),
    "rule-quantities": (_rule_quantities, "ruling warehouse"),
    "rule-products": (_rule_products, "files warehouse"),
    "validate": (_validate, "warehouse --window"),
    "report": (_report, "warehouse out_dir"),
    "stream": (
        _stream,
        "stream inbox warehouse --catch-up-only --every --max-files --csv",
    ),
    "sql": (_sql, "statement warehouse"),
    "query": (_query, "query data_dir"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook")
    parser.add_argument("--rows", type=int, default=40, help="rows of a result to show")
    parser.add_argument(
        "--save", metavar="DIR", help="write the result to a new Parquet folder"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser
