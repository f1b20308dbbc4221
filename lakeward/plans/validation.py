"""Validate datasets and quarantine rows that violate data quality rules."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from lakeward.functions.labels import map_values
from lakeward.governance.checks import QualityRun, Rules, run_checks, with_broken_rules
from lakeward.plans.datasets import (
    CUSTOMERS,
    PRODUCTS,
    RAW_TRANSACTIONS,
    TRANSACTIONS,
    Reader,
)
from lakeward.retail.rules import (
    CUSTOMER_RULES,
    PAYMENT_METHODS,
    PRODUCT_RULES,
    TRANSACTION_RULES,
)
from lakeward.sources.dataset import Dataset, Zone
from lakeward.sources.lake import Lake
from lakeward.workspace import run_concurrently

# Maps each cleaned dataset to its name in the quality history and its validation rules.
VALIDATIONS: dict[Dataset, tuple[str, Rules]] = {
    TRANSACTIONS: ("processed_transactions", TRANSACTION_RULES),
    CUSTOMERS: ("processed_customers", CUSTOMER_RULES),
    PRODUCTS: ("processed_products", PRODUCT_RULES),
}

QUARANTINED_TRANSACTIONS = Dataset(
    Zone.PROCESS,
    "quarantine/transactions.parquet",
    sources=(RAW_TRANSACTIONS,),
    transformation="Set aside the sales that break a quality rule",
    tags={"description": "Sales that break a quality rule, with the rules they break"},
)
PASSING_TRANSACTIONS = Dataset(
    Zone.PROCESS,
    "sales/passing_transactions.parquet",
    sources=(RAW_TRANSACTIONS,),
    transformation="Kept the sales that meet every quality rule",
    tags={"description": "Sales that meet every quality rule"},
)


class QualityError(Exception):
    """Raised when a dataset fails its quality checks in strict mode."""


def validate(
    lake: Lake,
    df: DataFrame,
    name: str,
    rules: Rules,
    strict: bool = False,
    dataset: Dataset | None = None,
) -> QualityRun:
    """Validate ``df`` and record the results in the quality history, linked to ``dataset``.

    Failed checks raise ``QualityError`` only if ``strict`` is set, after the results are recorded.
    """
    run = run_checks(df, rules)
    lake.journal.record_quality_run(
        name, run.row_count, list(map(asdict, run.checks)), dataset
    )
    if strict and run.failures:
        failures = "; ".join(
            f"{c.check} on {c.column}: {c.details}" for c in run.failures
        )
        raise QualityError(f"{name} failed {failures}")
    return run


def validate_datasets(
    lake: Lake,
    read: Reader | None = None,
    validations: dict[Dataset, tuple[str, Rules]] = VALIDATIONS,
    strict: bool = False,
) -> dict[Dataset, QualityRun]:
    """Validate datasets concurrently, by default the three cleaned datasets stored in the lake."""

    def validate_dataset(dataset: Dataset) -> QualityRun:
        return validate(
            lake, (read or lake.read)(dataset), *validations[dataset], strict, dataset
        )

    runs = run_concurrently(
        lake.spark, *[partial(validate_dataset, dataset) for dataset in validations]
    )
    return dict(zip(validations, runs))


def quarantine_transactions(
    lake: Lake, transactions: DataFrame, rules: Rules = TRANSACTION_RULES
) -> None:
    """Split raw transactions into quarantined and passing datasets, preserving their values."""
    normalized_columns = {
        "payment_method": map_values(col("payment_method"), PAYMENT_METHODS)
    }
    is_valid = size("broken_rules") == 0
    flagged = with_broken_rules(transactions, rules, normalized_columns)
    lake.write_all(
        {
            QUARANTINED_TRANSACTIONS: flagged.filter(~is_valid),
            PASSING_TRANSACTIONS: flagged.filter(is_valid).drop("broken_rules"),
        }
    )
