"""Pipeline stages that move source extracts through the raw, process and access zones."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import replace
from functools import partial

from lakeward.governance.checks import QualityRun
from lakeward.operators.relational import sort_nulls_last
from lakeward.plans.datasets import (
    ACCESS_DATASETS,
    CHANGE_FEEDS,
    CLEANED_DATASETS,
    RAW_DATASETS,
    DATASET_BUILDERS,
    SALES_BY_CATEGORY,
    SALES_BY_CATEGORY_CSV,
    TRANSACTION_PRODUCT_VIEW,
    Reader,
    derive,
)
from lakeward.plans.validation import VALIDATIONS, validate_datasets
from lakeward.sources.dataset import Dataset, Zone
from lakeward.sources.inventory import EXPECTED_PREFIXES
from lakeward.sources.lake import Lake
from lakeward.workspace import repartition_small_scan, run_concurrently

STAGES = ("raw", "process", "access")


def ingest_raw_zone(lake: Lake, read_extract: Reader) -> None:
    """Land the three extracts unchanged as CSV, overwriting the previous ones."""
    lake.write_all(
        {
            dataset: repartition_small_scan(read_extract(dataset))
            for dataset in RAW_DATASETS
        }
    )
    for prefix in EXPECTED_PREFIXES:
        if not lake.storage.holds_files(f"{Zone.RAW}/{prefix}"):
            raise OSError(f"Nothing was landed under {Zone.RAW}/{prefix}")


def build_process_zone(lake: Lake, strict: bool = False) -> dict[Dataset, QualityRun]:
    """Clean and validate the raw datasets with change feeds applied, and build the integrated view.

    Nothing is published if an input is missing or a value can't be parsed. Failed checks don't
    block writes; with ``strict`` they fail the stage afterwards, so no mart uses invalid data.
    """
    cleaned_datasets = [
        _with_change_feed(lake, dataset) for dataset in CLEANED_DATASETS
    ]
    lake.write_all(
        {dataset: derive(dataset, lake.read) for dataset in cleaned_datasets}
    )
    quality_runs, _ = run_concurrently(
        lake.spark,
        lambda: validate_datasets(lake, strict=strict),
        lambda: _rebuild(lake, TRANSACTION_PRODUCT_VIEW),
    )
    return quality_runs


def build_access_zone(lake: Lake) -> None:
    """Publish the three marts from the process zone, and a CSV copy of the category mart."""
    _rebuild_concurrently(lake, ACCESS_DATASETS)


def run_lake(
    lake: Lake,
    read_extract: Reader,
    run_id: str,
    until: str = STAGES[-1],
    strict: bool = False,
) -> list[str]:
    """Run the stages through ``until``, each reading the previous stage's stored output.

    Rerunning with the same ``run_id`` resumes from the first unfinished stage. Returns the stages
    executed by this call.
    """
    jobs = {
        "raw": lambda: ingest_raw_zone(lake, read_extract),
        "process": lambda: build_process_zone(lake, strict=strict),
        "access": lambda: build_access_zone(lake),
    }
    requested = STAGES[: STAGES.index(until) + 1]
    pending = [
        stage for stage in requested if not lake.journal.has_finished(run_id, stage)
    ]
    for stage in pending:
        jobs[stage]()
        lake.journal.record_finished(run_id, stage)
    return pending


def refresh_stale_datasets(lake: Lake, datasets: Iterable[Dataset]) -> None:
    """Rebuild any of ``datasets`` and their upstream dependencies whose sources have newer writes.

    The cleaned datasets are validated before any mart is published from them.
    """
    levels, frontier = [], set(datasets)
    while frontier:
        levels.insert(0, [_with_change_feed(lake, dataset) for dataset in frontier])
        frontier = {
            source
            for dataset in frontier
            for source in dataset.sources
            if source in DATASET_BUILDERS
        }

    for level in levels:
        for dataset in level:
            lake.recover(dataset)
        stale = [dataset for dataset in level if lake.is_stale(dataset)]
        if stale and level is levels[-1]:
            validations = {
                d: VALIDATIONS[d]
                for upstream in levels[:-1]
                for d in upstream
                if d in VALIDATIONS
            }
            validate_datasets(lake, validations=validations)
        _rebuild_concurrently(lake, stale)


def _with_change_feed(lake: Lake, dataset: Dataset) -> Dataset:
    feed = CHANGE_FEEDS.get(dataset)
    if feed is None or not lake.exists(feed):
        return dataset
    return replace(dataset, sources=(*dataset.sources, feed))


def _rebuild_concurrently(lake: Lake, datasets: Collection[Dataset]) -> None:
    """Rebuild ``datasets`` concurrently, except that the CSV export runs after its source mart."""
    sequential = [
        d for d in (SALES_BY_CATEGORY, SALES_BY_CATEGORY_CSV) if d in datasets
    ]
    parallel_jobs = [
        partial(_rebuild, lake, d) for d in datasets if d not in sequential
    ]
    run_concurrently(lake.spark, partial(_rebuild, lake, *sequential), *parallel_jobs)


def _rebuild(lake: Lake, *datasets: Dataset) -> None:
    """Rebuild ``datasets`` in order. The CSV export reuses the category mart unless it is stale."""
    for dataset in datasets:
        if dataset == SALES_BY_CATEGORY_CSV and not lake.is_stale(SALES_BY_CATEGORY):
            df = sort_nulls_last(
                lake.read(SALES_BY_CATEGORY), "month_year", "product_category"
            )
        else:
            df = derive(dataset, lake.read)
        lake.write(df, dataset)
