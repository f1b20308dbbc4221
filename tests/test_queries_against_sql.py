"""Compare each job that has a SQL equivalent with the result of that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from inspect import getmembers, isfunction
from pkgutil import iter_modules

import pytest

import lakeward.queries
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.support import assert_matches_sql, write_tables

SORTED_RESULTS = {
    "adhoc_lake_sql",
    "category_efficiency",
    "rfm_distribution",
    "sales_by_category",
    "sql_monthly_summary",
    "sql_payment_method_usage",
    "sql_region_segment_revenue",
    "sql_sales_by_payment",
    "top_products",
    "trace_lineage",
}


def discover_jobs_with_sql():
    for module in iter_modules(lakeward.queries.__path__, "lakeward.queries."):
        if module.name.endswith("_sql"):
            sql_module = import_module(module.name)
            job_module_name = module.name.removesuffix("_sql")
            for name, job in getmembers(import_module(job_module_name), isfunction):
                if job.__module__ == job_module_name and hasattr(
                    sql_module, name.upper()
                ):
                    yield pytest.param(job, getattr(sql_module, name.upper()), id=name)


@pytest.fixture(scope="module", params=["sf0.01", "awkward", "empty"])
def source_dir(request, spark, data_dir, tmp_path_factory):
    if request.param == "sf0.01":
        return data_dir / request.param
    tables = EDGE_CASE_TABLES if request.param == "awkward" else {}
    return write_tables(tmp_path_factory.mktemp(request.param), tables)


@pytest.fixture(scope="module")
def comparisons(request, spark, source_dir):
    """Yield a future per selected job. Comparisons run concurrently, as each leaves most cores idle."""

    def compare(job, sql):
        ordered = job.__name__ in SORTED_RESULTS
        assert_matches_sql(job(spark, str(source_dir)), sql, source_dir, ordered)

    test_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    sql_by_job = {params["job"]: params["sql"] for params in test_params}
    pool = ThreadPoolExecutor(max_workers=5)
    yield {job: pool.submit(compare, job, sql) for job, sql in sql_by_job.items()}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("job", "sql"), list(discover_jobs_with_sql()))
def test_job_matches_reference_sql(comparisons, job, sql):
    comparisons[job].result()
