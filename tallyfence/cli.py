"""Command-line interface for the batch job (the default), its self-checks and named queries."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyfence import plans
from tallyfence.jobs import batch, self_checks, validation
from tallyfence.jobs.batch import BatchOptions
from tallyfence.jobs.inputs import Inputs
from tallyfence.jobs.outputs import MAX_PLAIN_CSV_ROWS
from tallyfence.operators.outliers import OutlierRule
from tallyfence.operators.quantiles import QUARTILE_RULES

log = logging.getLogger("tallyfence")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed. Raises on failure."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.list_queries:
        for name, query in plans.catalog().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    if not (args.output_base or args.run_checks or args.query):
        parser.error("the batch job needs --output-base")
    if args.query and not args.data_dir:
        parser.error("--query needs --data-dir")
    try:
        inputs = _build_inputs(args)
        options = _build_batch_options(args)
        settings = _parse_query_settings(args) if args.query else {}
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(
        stream=sys.stdout, format="%(asctime)s %(levelname)-7s %(message)s"
    )
    log.setLevel(
        logging.WARNING
        if args.quiet
        else logging.DEBUG if args.verbose else logging.INFO
    )
    log.debug("Arguments: %s", vars(args))
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    if args.query:
        _write_or_show(
            plans.catalog()[args.query](spark, args.data_dir, **settings),
            args.result_path,
        )
    elif args.run_checks:
        self_checks.run(spark, inputs, options)
    else:
        batch.run(spark, inputs, args.output_base, options)
        if args.compare_with:
            validation.validate_outputs(spark, args.output_base, args.compare_with)


def _write_or_show(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.parquet(path)
    else:
        df.show(truncate=60)


def _parse_query_settings(args: argparse.Namespace) -> dict[str, object]:
    """Build the query's keyword arguments, casting each ``--set`` value to its default's type."""
    parameters = inspect.signature(plans.catalog()[args.query]).parameters.values()
    defaults = {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }
    settings = {}
    if "output_base" in defaults:
        settings["output_base"] = args.output_base
        if not args.output_base:
            log.warning(
                "Without --output-base, the files of %s are not kept", args.query
            )
    for name, value in args.set:
        if defaults.get(name) is None:
            raise ValueError(f"{args.query} has no setting {name}")
        settings[name] = type(defaults[name])(value)
    return settings


def _build_inputs(args: argparse.Namespace) -> Inputs:
    return Inputs(
        transactions_path=args.transactions_path,
        customers_path=args.customers_path,
        raw_lines=args.raw_lines,
        multi_line=args.multi_line,
        transaction_columns=dict(args.transaction_column),
        customer_columns=dict(args.customer_column),
        demo_transactions=args.demo_transactions,
        demo_customers=args.demo_customers,
    )


def _build_batch_options(args: argparse.Namespace) -> BatchOptions:
    return BatchOptions(
        rule=OutlierRule(args.quartile_rule, args.fence_factor, args.accuracy),
        money_scale=args.money_scale,
        report_regions=args.region_reports,
        log_flag_counts=args.log_flag_counts,
        sort_flagged=not args.unsorted,
        single_file=args.single_file,
        write_parquet=args.write_parquet,
        gzip_flagged=args.gzip,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyfence",
        description="Summarise transactions by region and month, and flag their outliers.",
    )
    add = parser.add_mutually_exclusive_group().add_argument
    add(
        "--run-checks",
        action="store_true",
        help="run only the self-checks; write nothing",
    )
    add("--query", choices=plans.catalog(), metavar="NAME", help="run one named query")
    add("--list-queries", action="store_true", help="list the named queries")

    # Kept for existing job definitions; a session is created whenever none is active.
    parser.add_argument("--create-session", action="store_true", help=argparse.SUPPRESS)

    add = parser.add_argument_group("inputs").add_argument
    add("--transactions-path", help="CSV or Parquet; demonstration data if left out")
    add("--customers-path", help="CSV or Parquet; demonstration data if left out")
    add(
        "--raw-lines",
        action="store_true",
        help="take CSV fields by position, not by the header",
    )
    add(
        "--multi-line",
        action="store_true",
        help="let quoted CSV fields span lines; no quarantine",
    )
    for option in ("--transaction-column", "--customer-column"):
        add(
            option,
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "INPUT_NAME"),
            help="what that input calls a column; may be repeated",
        )
    add(
        "--demo-transactions",
        type=int,
        default=Inputs.demo_transactions,
        help="rows to generate",
    )
    add(
        "--demo-customers",
        type=int,
        default=Inputs.demo_customers,
        help="customers to generate",
    )
    add("--data-dir", help="the folder of standard tables, for --query")

    add = parser.add_argument_group("analysis").add_argument
    add("--quartile-rule", choices=QUARTILE_RULES, default=OutlierRule.quartile_rule)
    add("--accuracy", type=int, default=OutlierRule.accuracy, help="of the approx rule")
    add(
        "--fence-factor",
        type=float,
        default=OutlierRule.fence_factor,
        help="in ranges q3 - q1",
    )
    add(
        "--money-scale",
        type=int,
        help="sum amounts exactly, rounded to this many decimals",
    )
    add(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="an optional argument of the --query function; may be repeated",
    )

    add = parser.add_argument_group("outputs").add_argument
    add("--output-base", help="the path or URI below which outputs are replaced")
    add(
        "--result-path",
        help="a new Parquet folder for the result of --query; else it is shown",
    )
    add(
        "--single-file",
        action="store_true",
        help="one file per CSV output: one task sorts it all",
    )
    add(
        "--write-parquet",
        action="store_true",
        help="also write the flagged rows as Parquet",
    )
    add(
        "--gzip",
        action=argparse.BooleanOptionalAction,
        help=f"compress the flagged CSV files; by default only beyond {MAX_PLAIN_CSV_ROWS:,} rows",
    )
    add(
        "--compare-with",
        metavar="BASE",
        help="fail unless the outputs agree with those there",
    )
    add(
        "--unsorted",
        action="store_true",
        help="skip the costly sort of the flagged rows",
    )

    add = parser.add_argument_group("logging").add_argument
    add(
        "--region-reports",
        nargs="*",
        default=BatchOptions.report_regions,
        metavar="REGION",
    )
    add(
        "--log-flag-counts",
        action="store_true",
        help="log the rows per flag and per region",
    )
    add("-v", "--verbose", action="store_true", help="log details too")
    add("-q", "--quiet", action="store_true", help="log only warnings and errors")
    return parser
