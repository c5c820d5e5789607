"""Build and query a retail data warehouse on Apache Spark."""

import argparse
import csv
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from starhouse.files import export, generator
from starhouse.files.cleaning import clean_files
from starhouse.files.full_run import run_files
from starhouse.files.landing import LANDED_ENTITIES
from starhouse.files.layout import raw_reader, star_in_files
from starhouse.files.modelling import build_star_files, version_customer_file
from starhouse.history import changes
from starhouse.incremental.run import run_increment
from starhouse.incremental.totals import merge_and_refresh
from starhouse.model import DIM_CUSTOMER, ENTITIES
from starhouse.named_queries import discover_queries
from starhouse.plans.bronze import SourceReader
from starhouse.plans.full_run import run_warehouse
from starhouse.plans.star import Star
from starhouse.plans.warehouse import Warehouse
from starhouse.quality.parity import differing_sales
from starhouse.reports import customers, kpis, products, stores
from starhouse.sources.csv import read_csv
from starhouse.sources.folders import Folder
from starhouse.sources.inputs import INPUT_TYPES, Inputs
from starhouse.sources.tables import Table
from starhouse.streaming.batches import run_available_now
from starhouse.streaming.landing import load_landing_folder

_REPORTS = {
    **kpis.HEADLINE_KPIS,
    "cube": kpis.cube,
    "category_growth": products.monthly_category_growth,
    "revenue_bridge": products.revenue_bridge,
    "top_products": products.top_per_category,
    "abc_classes": products.abc_classes,
    "store_days": stores.daily_series,
    "store_scorecard": stores.scorecard,
    "unusual_days": stores.unusual_days,
    "rfm": customers.rfm_scores,
    "cohorts": customers.cohort_retention,
    "active_customers": customers.rolling_active,
}

_OPTIONS = {
    "--source-format": {
        "choices": ("parquet", "csv", "catalog"),
        "default": "parquet",
        "help": "the source holds raw_sales.parquet and so on, or sales.csv, or is a schema with a table sales",
    },
    "--run-date": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "stamped on versions; default today",
    },
    "--moves": {
        "help": "address changes to apply after the load, as Parquet or as a .csv file"
    },
    "--strict": {
        "action": "store_true",
        "help": "stop before any write if a date or number is unreadable",
    },
    "--count": {"type": int, "default": 500, "help": "number of sales"},
    "--generate": {
        "type": int,
        "metavar": "COUNT",
        "help": "first replace the raw sales by synthetic ones",
    },
    "--seed": {"type": int, "default": 0},
    "--output": {"help": "a new folder for the whole result, as Parquet"},
    "--period": {
        "type": date.fromisoformat,
        "nargs": 2,
        "metavar": "DAY",
        "help": "first and last day of the sales",
    },
    "--superseded": {
        "action": "store_true",
        "help": "list the folders that are no longer in use instead",
    },
    "title": {"choices": list(_REPORTS)},
}


def load(
    spark: SparkSession,
    source: str,
    location: str,
    source_format: str,
    moves: str | None,
    run_date: date,
    strict: bool,
) -> DataFrame:
    """Load bronze, silver and gold from the sources, store the KPIs, and report row counts."""
    moves_df = _read_feed(spark, moves, "customer_moves") if moves else None
    read_source = _get_source_reader(spark, source, source_format)
    return run_warehouse(
        Warehouse.open(spark, location), read_source, run_date, moves_df, strict
    )


def load_changes(
    spark: SparkSession, source: str, location: str, run_date: date
) -> DataFrame:
    """Incrementally load product updates, address changes and sales updates from a directory, and store the KPIs."""
    feeds = map(
        Inputs(spark, source).read,
        ("product_updates", "customer_moves", "sales_updates"),
    )
    return run_increment(Warehouse.open(spark, location), *feeds, run_date)


def load_files(
    spark: SparkSession,
    folder: str,
    moves: str | None,
    run_date: date,
    generate: int | None,
) -> DataFrame:
    """Run all file jobs on a directory containing raw/, and report the size of each output."""
    return run_files(
        spark,
        folder,
        run_date,
        _read_feed(spark, moves, "customer_moves") if moves else None,
        generate,
    )


def compare(spark: SparkSession, gold_folder: str, location: str) -> DataFrame:
    """List the sales that differ between the gold CSV tables and a warehouse."""
    return differing_sales(
        star_in_files(spark, gold_folder), Star.stored(Warehouse(spark, location))
    )


def record_moves(
    spark: SparkSession, location: str, feed: str, run_date: date
) -> DataFrame:
    """Records address changes as new customer versions, and their outcomes in gold.move_outcomes."""
    return changes.record_moves(
        Warehouse.open(spark, location),
        _read_feed(spark, feed, "customer_moves"),
        run_date,
    )


def history(spark: SparkSession, location: str, customer_id: str) -> DataFrame:
    """Show all versions of one customer."""
    versions = Warehouse(spark, location).dimension(DIM_CUSTOMER).read()
    return versions.filter(versions.customer_id == customer_id).orderBy("customer_sk")


def counts(spark: SparkSession, location: str) -> DataFrame:
    """Show row counts for a loaded warehouse's bronze, silver and gold tables."""
    return Warehouse(spark, location).row_counts()


def merge_sales(spark: SparkSession, location: str, feed: str) -> DataFrame:
    """Merge new, corrected and voided sales into a warehouse's fact table and daily totals."""
    warehouse = Warehouse.open(spark, location)
    merge_and_refresh(warehouse, _read_feed(spark, feed, "sales_updates"))
    return warehouse.row_counts("gold")


def load_landed(spark: SparkSession, landing_folder: str, location: str) -> None:
    """Append to bronze the CSV files that have landed in customers/ and sales/ since the last run."""
    warehouse = Warehouse.open(spark, location)
    for entity in LANDED_ENTITIES:
        if Folder(spark, landing_folder).has(entity.name):
            run_available_now(load_landing_folder(warehouse, landing_folder, entity))


def report(
    spark: SparkSession, location: str, title: str, period: tuple[date, date] | None
) -> DataFrame:
    """Compute a KPI or other report from a loaded warehouse."""
    return _REPORTS[title](Star.stored(Warehouse(spark, location), period))


def generate(
    spark: SparkSession,
    source: str,
    raw_folder: str,
    source_format: str,
    count: int,
    seed: int,
) -> None:
    """Generate synthetic sales from the source's master tables and write them as CSV."""
    master_data = generator.master_choices(
        _get_source_reader(spark, source, source_format, position="row_no")
    )
    generator.write_sales_file(
        generator.draw_sales(master_data, count, seed), raw_folder
    )


def build_files(spark: SparkSession, processed_folder: str, gold_folder: str) -> None:
    """Build the three dimensions and the fact table as CSV from the processed tables."""
    build_star_files(spark, processed_folder, gold_folder)


def record_moves_in_file(
    spark: SparkSession, gold_folder: str, feed: str, run_date: date
) -> DataFrame:
    """Record address changes as new versions in a customer dimension stored as CSV."""
    return version_customer_file(
        spark, gold_folder, _read_feed(spark, feed, "customer_moves"), run_date
    )


def query(spark: SparkSession, name: str, source: str) -> DataFrame:
    """Run a named query over a directory of input tables."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(
            f"There is no query {name}. Choose from: {', '.join(sorted(queries))}"
        )
    return queries[name](spark, source)


def folders(spark: SparkSession, table_path: str, superseded: bool) -> None:
    """Print a table's current data directories for use by other tools."""
    table = Table(spark, table_path)
    for folder in table.superseded_folders() if superseded else table.folders():
        print(folder)


_COMMANDS: dict[str, tuple[Callable[..., DataFrame | None], str]] = {
    "load": (load, "source location --source-format --moves --run-date --strict"),
    "load-changes": (load_changes, "source location --run-date"),
    "load-files": (load_files, "folder --moves --run-date --generate"),
    "compare": (compare, "gold_folder location"),
    "record-moves": (record_moves, "location feed --run-date"),
    "history": (history, "location customer_id"),
    "counts": (counts, "location"),
    "merge-sales": (merge_sales, "location feed"),
    "load-landed": (load_landed, "landing_folder location"),
    "report": (report, "location title --period"),
    "generate": (generate, "source raw_folder --source-format --count --seed"),
    "clean-files": (clean_files, "raw_folder processed_folder --strict"),
    "build-files": (build_files, "processed_folder gold_folder"),
    "record-moves-in-file": (record_moves_in_file, "gold_folder feed --run-date"),
    "export-processed": (export.processed_to_parquet, "processed_folder out_folder"),
    "export-gold": (export.gold_to_parquet, "gold_folder out_folder"),
    "query": (query, "name source"),
    "folders": (folders, "table_path --superseded"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, arg_spec) in _COMMANDS.items():
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        returns_dataframe = get_type_hints(job)["return"] is DataFrame
        for arg_name in arg_spec.split() + ["--output"] * returns_dataframe:
            subparser.add_argument(arg_name, **_OPTIONS.get(arg_name, {}))
    args = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starhouse").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("starhouse")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    output_path = args.pop("output", None)
    result = args.pop("job")(spark, **args)
    if output_path is not None:
        result.write.parquet(output_path)
    elif result is not None:
        _print_csv(result)


def _get_source_reader(
    spark: SparkSession, source: str, source_format: str, position: str | None = None
) -> SourceReader:
    if source_format == "csv":
        return raw_reader(spark, source, position)
    if source_format == "catalog":
        entities_by_source = {entity.source: entity for entity in ENTITIES}
        return lambda name: spark.table(f"{source}.{entities_by_source[name].name}")
    return Inputs(spark, source).read_as_stored


def _print_csv(df: DataFrame) -> None:
    """Print all rows as CSV, fetching one partition at a time to the driver."""
    writer = csv.writer(sys.stdout, lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator())


def _read_feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    return (
        read_csv(spark, path, INPUT_TYPES[name])
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )
