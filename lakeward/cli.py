"""Command-line interface: ``python -m lakeward COMMAND ...``."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from datetime import datetime
from importlib import import_module
from inspect import getmembers, isfunction, signature
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lakeward.plans import crawl, deliveries, govern, reporting, security, zones
from lakeward.plans.datasets import ACCESS_DATASETS, make_source_reader
from lakeward.queries import JOB_MODULES
from lakeward.session import build_session
from lakeward.sources.dataset import Dataset, Zone
from lakeward.sources.lake import Lake
from lakeward.sources.storage import generate_unique_name
from lakeward.sources.tables import read_table

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show or write its result, if any."""
    arguments = _build_parser().parse_args(argv)
    result_df = arguments.command(build_session(), arguments)
    if result_df is None:
        return
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(arguments.rows, truncate=False)


def get_builtin_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions in ``lakeward.queries``, keyed by name."""
    modules = [import_module(f"lakeward.queries.{name}") for name in JOB_MODULES]
    return {
        name: job
        for module in modules
        for name, job in getmembers(module, isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def _ingest(spark: SparkSession, arguments: Arguments) -> None:
    """Land the extracts in the raw zone."""
    zones.ingest_raw_zone(
        Lake(spark, arguments.lake), make_source_reader(spark, arguments.sources)
    )


def _process(spark: SparkSession, arguments: Arguments) -> None:
    """Clean and validate the raw zone into the process zone."""
    zones.build_process_zone(Lake(spark, arguments.lake), strict=arguments.strict)


def _access(spark: SparkSession, arguments: Arguments) -> None:
    """Publish the marts in the access zone."""
    zones.build_access_zone(Lake(spark, arguments.lake))


def _run(spark: SparkSession, arguments: Arguments) -> None:
    """Run ingest, process and access; repeat with the same --run-id to resume."""
    lake = Lake(spark, arguments.lake)
    source_reader = make_source_reader(spark, arguments.sources)
    print(f"Run id: {arguments.run_id}")
    zones.run_lake(lake, source_reader, arguments.run_id, strict=arguments.strict)


def _govern(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Publish the catalog, lineage and quality reports, and store the policy."""
    return govern.run_govern_stage(Lake(spark, arguments.lake))


def _report(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Publish the management reports and return the recommendations."""
    return reporting.run_reporting_stage(Lake(spark, arguments.lake))


def _inventory(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Count the files under each expected prefix of a zone."""
    return deliveries.build_zone_inventory(Lake(spark, arguments.lake), arguments.zone)


def _load_drops(spark: SparkSession, arguments: Arguments) -> None:
    """Load a folder of delivered files and record their checksums."""
    lake = Lake(spark, arguments.lake)
    for feed in deliveries.FEEDS:
        deliveries.load_drops(lake, feed, arguments.folder)
    deliveries.store_file_manifest(lake, arguments.folder)


def _load_new_drops(spark: SparkSession, arguments: Arguments) -> None:
    """Incrementally load new or re-uploaded files from a folder."""
    deliveries.load_new_drops(Lake(spark, arguments.lake), arguments.folder)


def _audit(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Check the request log against the lake's policy and count the denials."""
    lake = Lake(spark, arguments.lake)
    requests = read_table(spark, arguments.sources, "access_requests")
    security.audit_access(lake, requests, security.load_policy(lake))
    return (
        lake.read(security.AUDITED_REQUESTS).groupBy("allowed", "denial_reason").count()
    )


def _superseded(spark: SparkSession, arguments: Arguments) -> None:
    """Print the archive folders containing a dataset's superseded versions."""
    dataset = Dataset(arguments.zone, arguments.name)
    for folder in Lake(spark, arguments.lake).superseded_folders(dataset):
        print(folder)


def _compact(spark: SparkSession, arguments: Arguments) -> None:
    """Compact a dataset, applying pending upserts and merging small files."""
    Lake(spark, arguments.lake).compact(Dataset(arguments.zone, arguments.name))


def _update(spark: SparkSession, arguments: Arguments) -> None:
    """Refresh stale datasets, including the marts, after ingesting sales or change records."""
    zones.refresh_stale_datasets(Lake(spark, arguments.lake), ACCESS_DATASETS)


def _crawl(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Catalog externally written datasets and profile the columns of all datasets."""
    lake = Lake(spark, arguments.lake)
    return crawl.profile_columns(lake, crawl.crawl_lake(lake))


def _sql(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run a SQL statement over the stored datasets."""
    return crawl.query_lake(Lake(spark, arguments.lake), arguments.statement)


def _job(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run a built-in job on the source tables."""
    job = get_builtin_jobs()[arguments.name]
    options = dict(option.split("=", 1) for option in arguments.set)
    return job(
        spark,
        arguments.sources,
        **{k: _parse_job_option(job, k, v) for k, v in options.items()},
    )


def _parse_job_option(job: Callable, name: str, raw_value: str) -> Any:
    """Parse a job option string based on the type of the parameter's default value."""
    if name not in signature(job).parameters:
        raise SystemExit(f"{job.__name__} has no option {name}")
    converters = {datetime: datetime.fromisoformat, int: int}
    return converters.get(type(signature(job).parameters[name].default), str)(raw_value)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lakeward", description="Run the jobs of a retail lake."
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to show"
    )
    parser.add_argument(
        "--output", help="a new folder to write the whole result to, as Parquet"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    add_command("ingest", _ingest, "lake", "sources")
    process_parser = add_command("process", _process, "lake")
    add_command("access", _access, "lake")
    run_parser = add_command("run", _run, "lake", "sources")
    run_parser.add_argument("--run-id", default=generate_unique_name())
    for command_parser in (process_parser, run_parser):
        command_parser.add_argument(
            "--strict", action="store_true", help="stop if a check fails"
        )
    add_command("govern", _govern, "lake")
    add_command("report", _report, "lake")
    add_command("inventory", _inventory, "lake").add_argument(
        "--zone", default=Zone.RAW
    )
    add_command("load-drops", _load_drops, "lake", "folder")
    add_command("load-new-drops", _load_new_drops, "lake", "folder")
    add_command("update", _update, "lake")
    add_command("crawl", _crawl, "lake")
    add_command("compact", _compact, "lake", "zone", "name")
    add_command("audit", _audit, "lake", "sources")
    add_command("superseded", _superseded, "lake", "zone", "name")
    add_command("sql", _sql, "lake", "statement")
    job_parser = add_command("job", _job)
    job_parser.add_argument(
        "name", choices=sorted(get_builtin_jobs()), metavar="name", help="%(choices)s"
    )
    job_parser.add_argument("sources")
    job_parser.add_argument(
        "--set", action="append", default=[], metavar="OPTION=VALUE"
    )
    return parser
