"""Large tables are dealt to more tasks than a usual shuffle has."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidepool.operators import spread as spreading
from tidepool.operators.spread import spread
from tidepool.plans import retail


def test_a_large_sales_log_is_merged_in_as_many_tasks_as_it_needs(spark, monkeypatch):
    monkeypatch.setattr(spreading, "PER_TASK", 100)
    sale = ["id as sale_id", "1L as item", "2L as store", "cast(id as double) as sale_amount", "'2013-01-01' as sale_date"]
    log = spark.range(2000).selectExpr(*sale)
    fetch = ["1L as page", "cast(id as int) as position", "timestamp_ntz'2018-01-01' as fetched_at"]
    feed = spark.range(1990, 2010).selectExpr(*sale, *fetch)
    merged = retail.upsert_sales(log.unionByName(log), feed)
    assert merged.where("source = 'log'").rdd.getNumPartitions() >= 40
    sources = {r.source: (r.n, r.ids) for r in merged.groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("sale_id").alias("ids")).collect()}
    assert sources == {"log": (1990, 1990), "feed": (20, 20)}


def test_copies_in_the_log_are_removed_after_it_is_dealt_by_sale_even_if_the_feed_is_small(spark):
    sale = ["id as sale_id", "1L as item", "2L as store", "cast(id as double) as sale_amount", "'2013-01-01' as sale_date"]
    fetch = ["1L as page", "cast(id as int) as position", "timestamp_ntz'2018-01-01' as fetched_at"]
    log = spark.range(50).selectExpr(*sale)
    merged = retail.upsert_sales(log.unionByName(log), spark.range(45, 55).selectExpr(*sale, *fetch))
    assert sorted(r.sale_id for r in merged.collect()) == list(range(55))
    plan = merged.where("source = 'log'")._jdf.queryExecution().sparkPlan().toString()
    joined = plan.index("Join")
    assert "HashAggregate(keys=[sale_id" in plan[:joined]
    assert "REPARTITION_BY_COL" in plan[joined:]


def test_ranges_keep_the_order_of_a_sort_and_small_tables_stay_as_they_are(spark):
    rows = spark.range(2000).select((F.col("id") * 7919 % 2003).alias("x"))
    ordered = spread(rows, "x", ordered=True, per_task=100).orderBy("x")
    assert ordered.rdd.getNumPartitions() == 20
    assert [r.x for r in ordered.collect()] == sorted(r.x for r in rows.collect())
    assert spread(rows, "x") is rows
