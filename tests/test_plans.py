"""Physical plans: pushdown reaches the scans and Python stays out of reports."""

import io
from contextlib import redirect_stdout

from silverline.plans import landing, listing, sales


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_listing_filters_reach_the_scan(spark, sf01):
    plan = _plan(listing.select_parquet_files(spark, sf01))
    assert "StringStartsWith(object_key,landing/parquet/)" in plan
    assert "ReadSchema: struct<object_key:string,last_modified:timestamp,size_bytes:bigint" in plan


def test_reports_prune_columns_and_stay_in_the_jvm(spark, sf01):
    plan = _plan(landing.producer_hourly_readings(spark, sf01))
    assert "ReadSchema: struct<producer:string,emitted_at:timestamp,metric:string,reading:double>" in plan
    assert "IsNotNull(emitted_at)" in plan
    for df in (sales.revenue_by_region_month(spark, sf01), sales.customer_spend_summary(spark, sf01)):
        p = _plan(df)
        assert "Python" not in p and "ArrowEval" not in p and "MapInPandas" not in p


def test_python_runs_only_to_unzip_workbooks(spark, sf01):
    from silverline.sources.payloads import parse_payloads
    from silverline.session import read_table_file

    plan = _plan(parse_payloads(read_table_file(spark, sf01, "ingest_payloads")))
    nodes = [line for line in plan.splitlines() if line.startswith("(") and "MapInPandas" in line]
    assert len(nodes) == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
