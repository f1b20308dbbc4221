"""The govern stage: reports on the catalog, lineage and quality documents of a govern zone.

Jobs accept documents as a DataFrame or a directory path, defaulting to the lake's govern zone.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_contains, col, count_if, isnull, lit

from lakeward.governance import documents, lineage, quality
from lakeward.governance.catalog import DATASET_KEYS
from lakeward.governance.policy import Policy, standard_policy
from lakeward.operators.relational import aggregate, union_by_name
from lakeward.plans.datasets import CUSTOMER_SUMMARY
from lakeward.plans.security import ZONE_POLICIES, store_policy
from lakeward.sources.dataset import Dataset, Zone
from lakeward.sources.folders import read_documents
from lakeward.sources.lake import Lake
from lakeward.workspace import (
    repartition_small_scan,
    materialize_as_parquet,
    cached,
    run_concurrently,
    create_small_dataframe,
)

Documents = DataFrame | str | None


class Records(NamedTuple):
    """Catalog entries, lineage edge records and quality runs."""

    entries: DataFrame
    edges: DataFrame
    runs: DataFrame


def _report_dataset(name: str, description: str) -> Dataset:
    return Dataset(
        Zone.METADATA, f"reports/{name}.parquet", tags={"description": description}
    )


CATALOG_LISTING = _report_dataset("catalog", "The current datasets of each bucket")
LINEAGE_TRACE = _report_dataset("lineage_trace", "One dataset's lineage, origins first")
PASS_RATES = _report_dataset("pass_rates", "Pass rates per dataset and kind of check")
FAILED_CHECKS = _report_dataset("failed_checks", "Every check that has failed")
REJECTED_DOCUMENTS = _report_dataset(
    "rejected_documents", "Documents that gave no record"
)
STAGE_REPORTS = (
    CATALOG_LISTING,
    LINEAGE_TRACE,
    PASS_RATES,
    FAILED_CHECKS,
    REJECTED_DOCUMENTS,
)

QUALITY_REPORT = _report_dataset("checks", "Every check of every past run")
REJECTED_METADATA = _report_dataset(
    "rejected_metadata", "Metadata documents that gave no record"
)
REJECTED_QUALITY = _report_dataset(
    "rejected_quality", "Quality documents that gave no run"
)

_COUNT_COLUMNS = ("document_count", "unreadable_count", "record_count", "finding_count")


def parse_documents(lake: Lake, source: Documents, *sections: str) -> DataFrame:
    """Parse the documents in the given ``sections``, or in all sections by default."""
    if isinstance(source, DataFrame):
        return documents.parse_documents(repartition_small_scan(source), *sections)
    source_dir = source or lake.storage.uri(Zone.METADATA)
    raw_docs = read_documents(lake.spark, source_dir, sections or documents.SECTIONS)
    return documents.parse_documents(raw_docs, *sections)


def read_governance_records(lake: Lake) -> Records:
    """Read the lake's catalog, lineage and quality records as input for the governance reports."""
    parsed_docs = materialize_as_parquet(documents.parse_documents(lake.documents()))
    extractors = (
        documents.catalog_entries,
        documents.lineage_records,
        documents.quality_runs,
    )
    return Records(*[extractor(parsed_docs) for extractor in extractors])


def read_current_catalog(lake: Lake) -> DataFrame:
    """Return the current catalog record of every dataset in the lake."""
    return _current_catalog(documents.parse_documents(lake.documents(), "metadata"))


def publish_catalog(lake: Lake, source: Documents = None) -> None:
    """Write each dataset's current record with its tags, and the paths of unreadable documents."""
    with cached(parse_documents(lake, source, "metadata")) as parsed_docs:
        rejected_docs = documents.rejected_documents(parsed_docs)
        lake.write_all(
            {
                CATALOG_LISTING: _current_catalog(parsed_docs),
                REJECTED_METADATA: rejected_docs,
            }
        )


def publish_quality_report(lake: Lake, source: Documents = None) -> None:
    """Write one row per historical check, and the paths of unreadable or incomplete documents."""
    with cached(parse_documents(lake, source, "quality")) as parsed_docs:
        checks = documents.build_quality_report(parsed_docs)
        rejected_docs = documents.rejected_documents(parsed_docs)
        lake.write_all({QUALITY_REPORT: checks, REJECTED_QUALITY: rejected_docs})


def run_govern_stage(
    lake: Lake,
    source: Documents = None,
    policy: Policy | None = None,
    lineage_target: Dataset = CUSTOMER_SUMMARY,
) -> DataFrame:
    """Publish ``STAGE_REPORTS`` and store the policy.

    If ``policy`` is omitted, keep the existing policy, or store the standard one if none exists.
    Return document, record and finding counts per section. A finding is a catalog record with an
    unknown name, an edge upstream of ``lineage_target``, or a failed check.
    """
    parsed_docs = materialize_as_parquet(parse_documents(lake, source))
    edges = documents.lineage_records(parsed_docs)
    checks = documents.build_quality_report(parsed_docs)
    report_builders: dict[Dataset, Callable[[], DataFrame]] = {
        CATALOG_LISTING: lambda: _current_catalog(parsed_docs),
        LINEAGE_TRACE: lambda: lineage.trace_upstream(
            edges, lineage_target.zone, lineage_target.name
        ),
        PASS_RATES: lambda: quality.pass_rates(checks),
        FAILED_CHECKS: lambda: quality.failed_checks(checks),
        REJECTED_DOCUMENTS: lambda: documents.rejected_documents(parsed_docs),
    }

    def publish_report(report: Dataset) -> None:
        lake.write(report_builders[report](), report)

    jobs = [partial(publish_report, report) for report in report_builders]
    if policy or not lake.exists(ZONE_POLICIES):
        jobs.append(partial(store_policy, lake, policy or standard_policy(lake.spark)))
    run_concurrently(lake.spark, *jobs)
    return _section_summary(lake, parsed_docs, edges, checks)


def _current_catalog(parsed_docs: DataFrame) -> DataFrame:
    return documents.current_catalog(documents.extract_catalog_records(parsed_docs))


def _section_summary(
    lake: Lake, parsed_docs: DataFrame, edges: DataFrame, checks: DataFrame
) -> DataFrame:
    all_rows = lit(True)
    section_col = col("section")
    sections = create_small_dataframe(
        lake.spark, zip(documents.SECTIONS), "section string"
    )
    catalog_df = lake.read(CATALOG_LISTING)
    distinct_edges = edges.select(*documents.EDGE_COLUMNS).distinct()
    has_unknown_name = array_contains(array(*DATASET_KEYS), documents.UNKNOWN)
    flags_df = union_by_name(
        _count_flags(sections, section_col),
        _count_flags(
            parsed_docs,
            section_col,
            document_count=all_rows,
            unreadable_count=isnull("content"),
        ),
        _count_flags(
            catalog_df,
            lit("metadata"),
            record_count=all_rows,
            finding_count=has_unknown_name,
        ),
        _count_flags(distinct_edges, lit("lineage"), record_count=all_rows),
        _count_flags(lake.read(LINEAGE_TRACE), lit("lineage"), finding_count=all_rows),
        _count_flags(
            checks, lit("quality"), record_count=all_rows, finding_count=~col("passed")
        ),
    )
    return aggregate(
        flags_df, ["section"], **{name: count_if(name) for name in _COUNT_COLUMNS}
    )


def _count_flags(df: DataFrame, section: Column, **conditions: Column) -> DataFrame:
    """Return each row's section and a boolean flag per count column, defaulting to false."""
    flags = [conditions.get(name, lit(False)) for name in _COUNT_COLUMNS]
    return df.select(section, *flags).toDF("section", *_COUNT_COLUMNS)
