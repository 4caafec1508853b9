"""End-to-end refresh (resume after a failure) and the legacy-into-live upsert."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bivouac.model import OPERATIONAL_SPECS, RENTAL_LINE_NAMES
from bivouac.plans import live, refresh, star
from tests.compare import assert_same_rows, plan_text, rows_of_spark


def test_full_refresh_resumes_after_failure(spark, data_root, tmp_path, monkeypatch):
    base = f"{data_root}/sf0.001"
    root = str(tmp_path / "run")
    original = star.STAR_REPORTS["revenue_cube"]

    def broken(tables):
        raise RuntimeError("stopped for the test")

    normalised, plain = [], refresh.normalize.normalize_all
    monkeypatch.setattr(refresh.normalize, "normalize_all", lambda df: normalised.append(df) or plain(df))
    monkeypatch.setitem(star.STAR_REPORTS, "revenue_cube", broken)
    with pytest.raises(RuntimeError):
        refresh.full_refresh(spark, base, root)
    before = {r.step: r.finished_at for r in spark.read.parquet(f"{root}/_steps").collect()}
    assert "legacy_fact" in before and "report_revenue_cube" not in before
    monkeypatch.setitem(star.STAR_REPORTS, "revenue_cube", original)
    log = {r.step: r for r in refresh.full_refresh(spark, base, root).collect()}
    reports = len(refresh.OPERATIONAL_REPORTS) + 2 * len(star.STAR_REPORTS) + 1
    assert len(log) == 6 + reports
    for step, finished in before.items():
        assert log[step].finished_at == finished
    cube = spark.read.parquet(f"{root}/reports/revenue_cube")
    assert_same_rows(rows_of_spark(cube), rows_of_spark(live.revenue_cube(spark, base)))
    staged = spark.read.parquet(f"{root}/staging").count()
    lines = spark.read.parquet(f"{base}/rental_lines.parquet").count()
    assert staged > lines
    assert len(normalised) == 1  # its tables are stored, not worked out again for each report


def test_warehouse_reports_over_the_stored_fact_equal_the_live_ones(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.01"
    stored = star.store_fact(live.fact_reservation(spark, base), str(tmp_path / "fact"))
    tables = star.live_star(spark, base, stored)
    for name, job in star.STAR_REPORTS.items():
        assert_same_rows(
            rows_of_spark(job(tables)), rows_of_spark(getattr(live, name)(spark, base)), ordered=True
        )


def test_one_year_report_reads_one_fact_partition(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.01"
    stored = star.store_fact(live.fact_reservation(spark, base), str(tmp_path / "fact"))
    plan = plan_text(star.revenue_by_campsite_category(star.live_star(spark, base, stored), 2000))
    assert "PartitionFilters: [isnotnull(book_year" in plan and "(book_year" in plan
    assert "= 2000)" in plan


def test_merge_keeps_live_rows_and_adds_new_keys(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.01"
    live_tables = {
        n: spark.read.parquet(f"{base}/{t}.parquet") for n, t in refresh.LIVE_TABLE_OF.items()
    }
    staging = spark.read.parquet(f"{base}/rental_lines.parquet").select(*RENTAL_LINE_NAMES)
    folder = str(tmp_path / "merged")
    summary = {r.table_name: r for r in refresh.merge_into_live(spark, staging, live_tables, folder).collect()}
    for name, spec in OPERATIONAL_SPECS.items():
        merged = spark.read.parquet(f"{folder}/{name}")
        key = list(spec.key)
        assert merged.groupBy(*key).count().where("count > 1").count() == 0
        live = live_tables[name].select(*spec.columns)
        assert live.exceptAll(merged.select(*spec.columns)).count() == 0
        assert summary[name].merged_rows == summary[name].live_rows + summary[name].inserted
    customers = spark.read.parquet(f"{folder}/customer")
    legacy_only = (
        staging.where(F.col("cust_code").isNotNull())
        .select("cust_code")
        .distinct()
        .join(live_tables["customer"].select("cust_code"), "cust_code", "left_anti")
    )
    assert customers.join(legacy_only, "cust_code", "left_semi").count() == legacy_only.count()
