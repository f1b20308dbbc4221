"""Tests for data quality, masking and governance document behavior that SQL can't express."""

import hmac
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lakeward import Dataset, Zone
from lakeward.governance import catalog, documents, quality
from lakeward.governance.checks import CheckResult, run_checks, with_broken_rules
from lakeward.governance.masking import mask_columns, process_secret
from lakeward.plans import govern, records, security, validation
from lakeward.queries.quality import export_quality_documents
from lakeward.queries.security import SECRET_SETTING, mask_restricted
from lakeward.workspace import create_small_dataframe
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.support import (
    assert_rows_equal,
    at,
    collect_rows,
    settings,
    table,
    write_tables,
)

# The secret and the personal data in these tests are synthetic.
SECRET = b"only for these tests"
PERSON = ("C1", "ada@mail.example", 5550100, "Ada")
PERSON_SCHEMA = "id string, EMAIL string, phone bigint, name string"


@pytest.fixture(scope="module")
def source_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), EDGE_CASE_TABLES)


def token(text, secret=SECRET):
    return (
        None if text is None else hmac.new(secret, text.encode(), "sha256").hexdigest()
    )


def test_checks_fail_on_nulls_and_missing_columns(spark):
    df = create_small_dataframe(
        spark, [(1, ""), (1, "a"), (2, "A"), (None, "a ")], "id int, `a.b` string"
    )
    run = run_checks(df, {"no_nulls": ["id", "a.b", "gone"], "unique": ["id", "a.b"]})
    assert run.row_count == 4
    assert run.checks == (
        CheckResult("no_nulls", "id", False, "1 null values found"),
        CheckResult("no_nulls", "a.b", True, "0 null values found"),
        CheckResult("no_nulls", "gone", False, "column not found"),
        CheckResult("unique", "id", False, "2 duplicate values found"),
        CheckResult("unique", "a.b", True, "0 duplicate values found"),
    )


def test_accepts_empty_rules_and_rejects_unknown_rules(spark):
    assert run_checks(spark.range(3), {}).checks == ()
    assert collect_rows(with_broken_rules(spark.range(1), {})) == [(0, [])]
    with pytest.raises(ValueError, match="positive"):
        run_checks(spark.range(3), {"positive": ["id"]})


def test_runs_in_same_second_do_not_overwrite_each_other(spark, lake):
    for _ in range(3):
        validation.validate(lake, spark.range(2), "numbers", {"unique": ["id"]})
    assert (
        documents.build_quality_report(
            documents.parse_documents(lake.documents())
        ).count()
        == 3
    )


def test_quarantine_split_preserves_all_rows(spark, lake):
    rows = EDGE_CASE_TABLES["raw_transactions"]
    validation.quarantine_transactions(lake, table(spark, "raw_transactions", rows))
    passing_df = lake.read(validation.PASSING_TRANSACTIONS)
    quarantined_df = lake.read(validation.QUARANTINED_TRANSACTIONS).drop("broken_rules")
    assert not passing_df.isEmpty()
    assert_rows_equal(passing_df.unionByName(quarantined_df), rows)


@pytest.mark.parametrize(
    ("classification", "expected"),
    [
        ("public", PERSON),
        ("Internal", PERSON),
        ("CONFIDENTIAL", ("C1", None, None, "Ada")),
        ("restricted", (token("C1"), None, None, None)),
    ],
)
def test_classification_determines_masked_columns(spark, classification, expected):
    person_df = create_small_dataframe(spark, [PERSON], PERSON_SCHEMA)
    tags = {"id": "personal_identifiers", "name": "health_data"}
    masked_df = mask_columns(person_df, classification, tags, SECRET)
    assert masked_df.dtypes == person_df.dtypes
    assert collect_rows(masked_df) == [expected]


@pytest.mark.parametrize(
    ("classification", "tags", "message"),
    [
        ("top secret", {}, "Unknown data class"),
        ("restricted", {"id": "personal_identifiers"}, "secret is needed"),
        ("restricted", {"idd": "financial_data"}, "don't exist"),
    ],
)
def test_masking_fails_closed_on_invalid_config(spark, classification, tags, message):
    with pytest.raises(ValueError, match=message):
        mask_columns(
            create_small_dataframe(spark, [PERSON], PERSON_SCHEMA), classification, tags
        )


@pytest.mark.parametrize("secret", [SECRET, SECRET * 10])
def test_mask_restricted_uses_hmac_tokens_and_writes_audit_record(
    spark, lake, source_dir, secret
):
    with settings(spark, {SECRET_SETTING: secret.decode()}):
        masked_df = mask_restricted(spark, str(source_dir), lake.storage.root)
    sales = EDGE_CASE_TABLES["raw_transactions"]
    assert_rows_equal(
        masked_df, [(r[0], token(r[1], secret), r[2], r[3], None, None) for r in sales]
    )
    (audit_file,) = Path(lake.storage.root_path, Zone.SECURITY).rglob("*.json")
    assert (
        json.loads(audit_file.read_text())["dataset"]["object"]
        == "sales/transactions.csv"
    )


def test_tokens_without_secret_are_stable_only_within_process(spark, source_dir):
    def collect_tokens():
        return set(collect_rows(mask_restricted(spark, str(source_dir)), "customer_id"))

    first_tokens = collect_tokens()
    assert collect_tokens() == first_tokens
    process_secret.cache_clear()
    second_tokens = collect_tokens()
    assert len(first_tokens) == len(
        {row[1] for row in EDGE_CASE_TABLES["raw_transactions"]}
    )
    assert first_tokens & second_tokens == {(None,)}


def test_query_plan_does_not_leak_secret(spark, capsys):
    mask_columns(
        spark.range(1), "restricted", {"id": "personal_identifiers"}, SECRET
    ).explain(True)
    plan = capsys.readouterr().out.lower()
    assert all(
        bytes(byte ^ pad for byte in SECRET).hex() not in plan
        for pad in (0, 0x36, 0x5C)
    )


def test_publish_masked_does_not_modify_source(spark, lake):
    source = Dataset(Zone.PROCESS, "crm/people.parquet")
    lake.write(create_small_dataframe(spark, [PERSON], PERSON_SCHEMA), source)
    masked_copy = security.publish_masked(lake, source, "Confidential")
    assert collect_rows(lake.read(masked_copy)) == [("C1", None, None, "Ada")]
    assert collect_rows(lake.read(source)) == [PERSON]


def test_exported_documents_match_quality_runs(spark, lake, source_dir):
    def to_document(run):
        keys = ("check", "column", "passed", "details")
        return {
            "dataset": run["dataset"],
            "timestamp": run["checked_at"].isoformat(timespec="microseconds"),
            "row_count": run["row_count"],
            "checks": run["checks"]
            and [c and dict(zip(keys, c.values())) for c in run["checks"]],
        }

    exported = collect_rows(
        export_quality_documents(spark, str(source_dir), lake.storage.root)
    )
    runs = pq.read_table(source_dir / "quality_runs.parquet").to_pylist()
    assert [
        (run_id, count, json.loads(body)) for run_id, count, body in sorted(exported)
    ] == [(run["run_id"], len(run["checks"] or []), to_document(run)) for run in runs]
    assert_rows_equal(
        lake.documents().select("body"), [(body,) for _, _, body in exported]
    )


def test_quality_run_export_is_idempotent(spark, lake, tmp_path):
    runs_df = table(
        spark, "quality_runs", [(n, "sales", at("2024-01-01"), 5, []) for n in (1, 2)]
    )
    for _ in range(2):
        records.export_quality_runs(lake, runs_df)
    files = sorted(Path(lake.storage.root_path, Zone.METADATA, "quality").iterdir())
    assert [file.name for file in files] == ["run-1.json", "run-2.json"]
    assert [json.loads(file.read_text())["row_count"] for file in files] == [5, 5]

    records.export_quality_bundles(runs_df, str(tmp_path / "bundled/quality"))
    assert govern.parse_documents(lake, str(tmp_path / "bundled")).count() == 2


def test_persistent_lake_requires_tokenization_secret(spark, lake, source_dir):
    with pytest.raises(ValueError, match="secret"):
        mask_restricted(spark, str(source_dir), lake.storage.root)


def test_document_directory_is_read_recursively(lake, tmp_path):
    valid_json = json.dumps({"object_name": "x", "owner": {"team": 1}}, indent=2)
    files = {
        "metadata/_a/.b/c é+%41.json": valid_json,
        # Synthetic document, deliberately truncated.
        "metadata/cut.json": '{"object_name": "x"',
        "metadata/empty.json": "",
        "metadata/readme.md": "not a document",
        "metadata/_SUCCESS": "",
        "notes/other.json": "{}",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    govern.publish_catalog(lake, str(tmp_path))
    assert_rows_equal(
        govern.parse_documents(lake, str(tmp_path)).select("doc_path"),
        zip([*files][:4]),
    )
    assert_rows_equal(
        lake.read(govern.REJECTED_METADATA).select("doc_path"), zip([*files][1:4])
    )
    assert collect_rows(
        lake.read(govern.CATALOG_LISTING), "source_bucket", "object_name", "tags"
    ) == [("unknown", "x", {"owner": '{"team":1}'})]


def test_quality_run_export_round_trips(spark, lake):
    runs_df = table(spark, "quality_runs", EDGE_CASE_TABLES["quality_runs"])
    records.export_quality_runs(lake, runs_df)
    loaded_df = documents.quality_runs(govern.parse_documents(lake, None))
    assert loaded_df.dtypes == runs_df.dtypes
    assert_rows_equal(
        loaded_df.drop("run_id"),
        collect_rows(runs_df.filter("dataset IS NOT NULL").drop("run_id")),
    )


def test_detects_schema_drift_and_sensitive_columns_from_lake_metadata(spark, lake):
    dataset = Dataset(
        Zone.PROCESS, "crm/people.parquet", tags={"data_classification": "Internal"}
    )
    person_df = create_small_dataframe(spark, [PERSON], PERSON_SCHEMA)
    lake.write(person_df.select("id", "phone", "name"), dataset)
    lake.write(person_df.selectExpr("id", "string(phone)", "EMAIL"), dataset)

    entries_df = documents.catalog_entries(govern.parse_documents(lake, None))
    assert entries_df.dtypes == table(spark, "catalog_entries", []).dtypes
    assert_rows_equal(
        catalog.detect_schema_drift(entries_df).select("column_name", "change_type"),
        [("EMAIL", "added"), ("name", "removed"), ("phone", "retyped")],
    )
    assert collect_rows(catalog.scan_sensitive_columns(entries_df)) == [
        (dataset.zone, dataset.name, ["email", "phone"], "internal", True)
    ]


def test_large_column_and_check_arrays_are_not_truncated(spark):
    timestamp = at("2024-01-01")
    names = [f"column{i}" for i in range(20_000)]
    columns = [(name, "int") for name in names]
    entries = [
        (n, "zone", "wide", timestamp, "csv", 1, columns[: 20_000 - n], None)
        for n in (0, 1)
    ]
    drift_df = catalog.detect_schema_drift(table(spark, "catalog_entries", entries))
    assert collect_rows(drift_df, "column_name", "change_type") == [
        (names[-1], "removed")
    ]

    checks = [("unique", name, name != names[-1], "") for name in names]
    failures_df = quality.find_open_failures(
        table(spark, "quality_runs", [(1, "wide", timestamp, 1, checks)])
    )
    assert collect_rows(failures_df, "column_name") == [(names[-1],)]
