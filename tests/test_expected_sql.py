"""Every job with expected-result SQL gives the same rows as DuckDB on the same tables."""

import os

import pytest

from tests.compare import duck, duck_rows, spark_rows
from trendlens import jobs
from trendlens.plans.dashboards_sql import DASHBOARD_SQL
from trendlens.plans.reports_sql import REPORT_SQL
from trendlens.plans.tables_sql import TABLE_SQL

CASES = sorted({**REPORT_SQL, **TABLE_SQL, **DASHBOARD_SQL}.items())
SCALES = ["sf0.001", "odd"]


def folder(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="module", params=SCALES)
def tables(request):
    path = folder(request.param)
    if not os.path.exists(os.path.join(path, "trending_rows.parquet")):
        pytest.skip(f"no tables for {request.param}")
    return path, duck(path)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, tables, name, sql):
    path, con = tables
    assert spark_rows(getattr(jobs, name)(spark, path)) == duck_rows(con, sql)
