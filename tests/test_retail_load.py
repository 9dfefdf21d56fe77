"""The whole retail load: its account, its tables, and what a failed run leaves."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tidepool.plans import retail, retail_load
from tidepool.sources.tables import load


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_account_tables_and_failed_run(spark, odd, tmp_path):
    log, feed, table = load(spark, odd, "store_sales"), load(spark, odd, "feed_pages"), str(tmp_path / "retail")
    assert retail_load.current_tables(spark, table) == {}
    account = retail_load.load_retail(spark, log, feed, table)
    assert_same_rows(account, retail_load.RETAIL_FULL_LOAD_SQL, odd)
    rows = {r.stage: r for r in account.collect()}
    assert rows["clean"].rows_in == rows["sales"].rows_out and min(r.replaced for r in rows.values()) >= 0

    tables = retail_load.current_tables(spark, table)
    assert_same_rows(tables["sales"], retail.SALES_LOG_UPSERT_SQL, odd)
    assert_same_rows(tables["monthly"], retail.MONTHLY_SALES_TOTAL_SQL, odd)

    broken = log.withColumn("sale_amount", F.raise_error(F.lit("unreadable")).cast("double"))
    with pytest.raises(Exception, match="unreadable"):
        retail_load.load_retail(spark, broken, feed, table)
    assert same_rows(retail_load.current_tables(spark, table)["sales"], tables["sales"])


def test_no_rows(spark, odd, tmp_path):
    log, feed = load(spark, odd, "store_sales").limit(0), load(spark, odd, "feed_pages").limit(0)
    account = retail_load.load_retail(spark, log, feed, str(tmp_path / "retail")).collect()
    assert {r.stage for r in account} == {"pages", "items", "stores", "sales", "clean"}
    assert {tuple(r)[1:] for r in account} == {(0, 0, 0, 0)}
