"""Retail sales jobs against their reference SQL and small hand-made cases."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tidepool.plans import retail

ORACLES = [
    (retail.monthly_sales_total_job, retail.MONTHLY_SALES_TOTAL_SQL),
    (retail.sales_upsert_job, retail.SALES_LOG_UPSERT_SQL),
    (retail.retail_combined_job, retail.RETAIL_COMBINED_SQL),
    (retail.store_weekday_job, retail.STORE_WEEKDAY_PROFILE_SQL),
    (retail.store_best_month_job, retail.STORE_BEST_MONTH_SQL),
    (retail.feed_audit_job, retail.FEED_PAGE_AUDIT_SQL),
    (retail.store_daily_sales_job, retail.STORE_DAILY_SALES_SQL),
    (retail.store_item_monthly_job, retail.STORE_ITEM_MONTHLY_SALES_SQL),
    (retail.store_item_weekly_job, retail.STORE_ITEM_WEEKLY_SALES_SQL),
    (retail.brand_sales_by_state_job, retail.BRAND_SALES_BY_STATE_SQL),
    (retail.sales_change_log_job, retail.SALES_CHANGE_LOG_SQL),
    (retail.average_rank_job, retail.AVERAGE_RANK_SQL),
    (retail.clean_store_job, retail.CLEAN_STORE_SQL),
    (retail.sales_date_quarantine_job, retail.SALES_DATE_QUARANTINE_SQL),
    (retail.feed_items_job, retail.FEED_ITEMS_LOAD_SQL),
    (retail.feed_stores_job, retail.FEED_STORES_LOAD_SQL),
    (retail.feed_sales_job, retail.FEED_SALES_LOAD_SQL),
    (retail.sales_quality_job, retail.SALES_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), sql, path)


def test_change_log_turns_the_old_log_into_the_new_one(spark, odd):
    log = retail.load(spark, odd, "store_sales").select(*retail.SALE_COLUMNS).distinct()
    changes = retail.sales_change_log_job(spark, odd)
    replaced = log.join(changes.where("change = 'changed'"), "sale_id", "left_anti").unionByName(changes.select(*log.columns))
    merged = retail.sales_upsert_job(spark, odd).drop("source")
    assert replaced.exceptAll(merged).count() == merged.exceptAll(replaced).count() == 0


def test_distinct_sales_are_counted_after_a_shuffle(spark, odd):
    plan = retail.sales_quality_job(spark, odd)._jdf.queryExecution().executedPlan().toString()
    keys = ", ".join(rf"{column}#\d+L?" for column in retail.SALE_COLUMNS)
    dealt = re.search(rf"Exchange hashpartitioning\({keys}, \d+\), REPARTITION_BY_COL.*", plan, re.S)
    assert dealt and "Aggregate(keys=[sale_id" not in dealt.group()
