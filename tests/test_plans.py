"""Plan shape: no Python in the hot path, no cartesian products, pruned and pushed-down scans."""

import pytest

from emporium.jobs import models as M
from emporium.jobs import reports as R


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [M.fct_sales, M.dim_users, M.kpi_daily_sales, M.kpi_category_sales, R.quality_report])
def test_no_python_udf_or_cartesian(spark, data_dir, job):
    text = plan(job(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_price_filter_reaches_the_scan(spark, data_dir):
    text = plan(M.stg_products(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(price), GreaterThan(price," in text


def test_fact_scan_reads_only_needed_columns(spark, data_dir):
    text = plan(M.fct_sales(spark, f"{data_dir}/sf0.001"))
    assert "description" not in text


def test_co_located_landing_builds_the_fact_without_shuffling_lines(spark, data_dir, tmp_path):
    from emporium.jobs import loads as LD
    from emporium.params import REPORT_DATE, REPORT_TIME
    from emporium.plans import marts
    from emporium.sources.tables import read_catalog_sources, read_sources

    folder = f"{data_dir}/sf0.001"
    LD.land_co_located(spark, folder, str(tmp_path), "co_located_case", buckets=8).collect()
    landed = marts.build_models(read_catalog_sources(spark, "co_located_case"), REPORT_DATE, REPORT_TIME)
    plain = marts.build_models(read_sources(spark, folder), REPORT_DATE, REPORT_TIME)
    fact = landed.fct_sales(REPORT_TIME)
    assert sorted(map(tuple, fact.collect())) == sorted(map(tuple, plain.fct_sales(REPORT_TIME).collect()))
    assert "Exchange hashpartitioning(order_id" not in plan(fact)
    assert "Exchange hashpartitioning" not in plan(landed.order_aggs)
