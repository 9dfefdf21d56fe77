"""Retail sales: landing the feed, merging it into the sales log, joining items
and stores, cleaning, and the calendar summaries built on top.

Transforms take and return DataFrames; the ``*_job`` functions read the landed
tables from a folder, run a transform, save what the job is meant to save under
the session's shared folder, and return the result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.dates import month_end, parse_sale_date, weekday_name
from tidepool.operators.joins import attach_one_row
from tidepool.operators.ranks import average_rank
from tidepool.operators.resample import resample
from tidepool.operators.spread import spread
from tidepool.operators.topk import best_per_group
from tidepool.session import input_dir, job_dir
from tidepool.sources import feed as feedsrc
from tidepool.sources import store
from tidepool.sources.csv import read_csv, write_csv
from tidepool.sources.tables import load

SALE_COLUMNS = ["sale_id", "item", "store", "sale_amount", "sale_date"]


# --- merging the feed into the sales log -----------------------------------


def newest_feed_versions(feed_records: DataFrame) -> DataFrame:
    """One version of every sale in the feed: the latest fetch wins, then the
    higher page, then the later position."""
    rank = F.struct("fetched_at", "page", "position", *SALE_COLUMNS[1:])
    newest = feed_records.groupBy("sale_id").agg(F.max_by(F.struct(*SALE_COLUMNS[1:]), rank).alias("w"))
    return newest.select("sale_id", "w.*")


def upsert_sales(log: DataFrame, feed_records: DataFrame) -> DataFrame:
    """Newest version of every sale: the feed's if it has one, else the log's.

    Rows of the log that share a sale id are copies and count once. The log
    loses the feed's sales in a join and its copies in a hash aggregation, both
    by sale id, so it is shuffled once and never sorted to find a winner. The
    larger the log, the more tasks share it; an anti-join would be moved ahead
    of that shuffle, into fewer tasks."""
    feed = newest_feed_versions(feed_records)
    newer = feed.select("sale_id", F.lit(True).alias("_newer"))
    old, newer = spread(log.select(*SALE_COLUMNS), "sale_id", beside=newer)
    kept = old.join(newer, "sale_id", "left").where(F.col("_newer").isNull()).drop("_newer").distinct()
    return kept.withColumn("source", F.lit("log")).unionByName(feed.withColumn("source", F.lit("feed")))


def change_log(log: DataFrame, feed_records: DataFrame) -> DataFrame:
    """Sales that the feed adds to the log or corrects in it, with old and new values.

    Null equals null and nothing else, and text is compared exactly. Records
    without a sale id, and sales sent again as they were, are left out. Only the
    log's rows of sales in the feed are kept before its copies are removed."""
    feed = newest_feed_versions(feed_records.where(F.col("sale_id").isNotNull()))
    fields = SALE_COLUMNS[1:]
    old = log.join(feed.select("sale_id"), "sale_id", "left_semi").select("sale_id", *[F.col(c).alias(f"old_{c}") for c in fields])
    both = feed.join(old.distinct().withColumn("_known", F.lit(True)), "sale_id", "left")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in fields])
    change = F.when(F.col("_known").isNull(), "added").when(~same, "changed")
    return both.withColumn("change", change).where("change is not null").select(
        "sale_id", "change", *[f"old_{c}" for c in fields], *fields
    )


def merged_sales(spark: SparkSession, folder: str) -> DataFrame:
    return upsert_sales(
        load(spark, folder, "store_sales"),
        feedsrc.sales_records(load(spark, folder, "feed_pages")),
    )


def combine(sales: DataFrame, items: DataFrame, stores: DataFrame) -> DataFrame:
    """Every sale with its item and store columns; unmatched keys give nulls.

    The item and store tables are catalog dimensions that do not grow with
    the sales, so they are broadcast when small; Spark falls back to a
    shuffle join when they exceed the broadcast threshold.
    """
    out = sales.select(*SALE_COLUMNS).join(
        items, sales["item"] == items["item_id"], "left"
    )
    out = out.join(stores, out["store"] == stores["store_id"], "left")
    return out.select(
        *SALE_COLUMNS,
        *feedsrc.ITEM_RECORD.fieldNames(),
        *feedsrc.STORE_RECORD.fieldNames(),
    )


def combined_from(spark: SparkSession, folder: str) -> DataFrame:
    feed = load(spark, folder, "feed_pages")
    sales = upsert_sales(load(spark, folder, "store_sales"), feedsrc.sales_records(feed))
    return combine(sales, feedsrc.items_table(feed), feedsrc.stores_table(feed))


def parse_combined(combined: DataFrame) -> DataFrame:
    """Combined sales with ``parsed`` (timestamp or null) beside the raw text."""
    return combined.withColumn("parsed", parse_sale_date(F.col("sale_date")))


def clean_sales(combined: DataFrame) -> DataFrame:
    """Parsed, typed sales with month, weekday and sales total; rows whose date
    does not parse are left out (see :func:`date_quarantine`)."""
    return clean_parsed(parse_combined(combined))


def clean_parsed(parsed: DataFrame) -> DataFrame:
    """:func:`clean_sales` of combined sales whose ``parsed`` column is
    already computed (e.g. read back from a saved table)."""
    p = parsed.where(F.col("parsed").isNotNull())
    return p.select(
        "store_id",
        "item_id",
        "sale_id",
        F.col("parsed").alias("sale_date"),
        "sale_amount",
        "item_upc14",
        "item_upc12",
        "item_brand",
        "item_name",
        "item_price",
        "store_address",
        "store_zipcode",
        "store_city",
        "store_state",
        F.month("parsed").alias("month"),
        weekday_name(F.col("parsed")).alias("day_of_week"),
        (F.col("sale_amount") * F.col("item_price")).alias("sales_total"),
    )


def date_quarantine(parsed: DataFrame) -> DataFrame:
    """Rows of :func:`parse_combined` whose sale_date is null or unreadable, raw text kept."""
    return parsed.where(F.col("parsed").isNull()).drop("parsed")


def clean_from(spark: SparkSession, folder: str) -> DataFrame:
    return clean_sales(combined_from(spark, folder))


# --- calendar summaries ----------------------------------------------------


def monthly_totals(clean: DataFrame) -> DataFrame:
    """Sales value, units and row count per calendar month, empty months kept."""
    return resample(
        clean,
        "sale_date",
        "M",
        {
            "total": F.sum("sales_total"),
            "units": F.sum("sale_amount"),
            "sales": F.count(F.lit(1)),
        },
        zero_fill=("total", "units", "sales"),
    )


def store_daily(clean: DataFrame) -> DataFrame:
    """Daily units, value, counts and mean amount per store, empty days kept."""
    out = resample(
        clean.where(F.col("store_id").isNotNull()),
        "sale_date",
        "D",
        {
            "units": F.sum("sale_amount"),
            "value": F.sum("sales_total"),
            "sales": F.count(F.lit(1)),
            "mean_amount": F.avg("sale_amount"),
        },
        by=("store_id",),
        zero_fill=("units", "value", "sales"),
        period="day",
    )
    return out


def store_item_monthly(clean: DataFrame) -> DataFrame:
    """Monthly count, units and value per (store, item), empty months kept."""
    return resample(
        clean.where(F.col("store_id").isNotNull() & F.col("item_id").isNotNull()),
        "sale_date",
        "M",
        {
            "sales": F.count(F.lit(1)),
            "units": F.sum("sale_amount"),
            "value": F.sum("sales_total"),
        },
        by=("store_id", "item_id"),
        zero_fill=("sales", "units", "value"),
    )


def store_item_weekly(clean: DataFrame) -> DataFrame:
    """Weekly count, units and value per (store, item), empty weeks kept."""
    return resample(
        clean.where(F.col("store_id").isNotNull() & F.col("item_id").isNotNull()),
        "sale_date",
        "W",
        {
            "sales": F.count(F.lit(1)),
            "units": F.sum("sale_amount"),
            "value": F.sum("sales_total"),
        },
        by=("store_id", "item_id"),
        zero_fill=("sales", "units", "value"),
    )


def brand_ranks(clean: DataFrame) -> DataFrame:
    """Sales of every brand in every state, with its share of the state's value
    and its rank there; values that are equal to the cent share a rank.

    Brands and states are compared without outer spaces and without case."""
    named = clean.select(
        F.upper(F.trim("store_state")).alias("state"), F.lower(F.trim("item_brand")).alias("brand"), "sale_amount", "sales_total"
    )
    totals = named.where("state != '' and brand != ''").groupBy("state", "brand").agg(
        F.count(F.lit(1)).alias("sales"),
        F.coalesce(F.sum("sale_amount"), F.lit(0.0)).alias("units"),
        F.coalesce(F.sum("sales_total"), F.lit(0.0)).alias("value"),
    )
    state = Window.partitionBy("state")
    return totals.withColumn("share", F.try_divide("value", F.sum("value").over(state))).withColumn(
        "rank", F.rank().over(state.orderBy(F.desc(F.round("value", 2)))).cast("long")
    )


def store_best_month(clean: DataFrame) -> DataFrame:
    """Each store's month with the largest sales value (ties: earliest)."""
    monthly = (
        clean.where(F.col("store_id").isNotNull())
        .groupBy("store_id", month_end(F.col("sale_date")).alias("period"))
        .agg(F.sum("sales_total").alias("value"))
        .where(F.col("value").isNotNull())
    )
    best = best_per_group(monthly, ["store_id"], "value", "period", largest=True)
    counts = monthly.groupBy("store_id").agg(F.count(F.lit(1)).alias("months"))
    return best.join(counts, "store_id").select(
        "store_id", F.col("period").alias("best_month"), "value", "months"
    )


def weekday_profile(clean: DataFrame) -> DataFrame:
    """Units and value by weekday, pooled over stores and dates."""
    return clean.groupBy("day_of_week").agg(
        F.count(F.lit(1)).alias("sales"),
        F.coalesce(F.sum("sale_amount"), F.lit(0.0)).alias("units"),
        F.coalesce(F.sum("sales_total"), F.lit(0.0)).alias("value"),
        F.avg("sale_amount").alias("mean_amount"),
    )


def quality_report(sales: DataFrame, item_ids: DataFrame, store_ids: DataFrame) -> DataFrame:
    """One-row validation summary of the landed sales log.

    Unknown ids are found with a left join against the id lists, which are
    catalog-sized; the per-row flags are then summed in one aggregation.
    """
    good_date = parse_sale_date(F.col("sale_date")).isNotNull()
    flagged = (
        sales.join(
            item_ids.select(F.col("item_id").alias("item"), F.lit(True).alias("_known_item")),
            "item",
            "left",
        )
        .join(
            store_ids.select(F.col("store_id").alias("store"), F.lit(True).alias("_known_store")),
            "store",
            "left",
        )
    )
    totals = flagged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("item").isNull()).alias("null_item"),
        F.count_if(F.col("store").isNull()).alias("null_store"),
        F.count_if(F.col("sale_amount").isNull()).alias("null_amount"),
        F.count_if(F.col("sale_amount") < 0).alias("negative_amount"),
        F.count_if(~good_date).alias("bad_date"),
        F.count_if(F.col("item").isNotNull() & F.col("_known_item").isNull()).alias("unknown_item"),
        F.count_if(F.col("store").isNotNull() & F.col("_known_store").isNull()).alias("unknown_store"),
    )
    # Dealt to tasks first, as nearly all sales differ and would fill the memory of a task that scans many.
    dealt = sales.select(*SALE_COLUMNS).repartition(*SALE_COLUMNS)
    distinct = dealt.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    return attach_one_row(totals, distinct).select(
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "null_item",
        "null_store",
        "null_amount",
        "negative_amount",
        "bad_date",
        "unknown_item",
        "unknown_store",
    )


# --- jobs ------------------------------------------------------------------


def feed_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land the item catalog and quarantine unusable item pages."""
    feed = load(spark, folder, "feed_pages")
    out = job_dir(spark, "feed_items")
    store.write_version(feedsrc.unusable_fetches(feedsrc.parse_fetches(feed, "items")), f"{out}/quarantine")
    path = store.write_version(feedsrc.items_table(feed), f"{out}/items")
    return spark.read.parquet(path)


def feed_stores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land the store list and quarantine unusable store pages."""
    feed = load(spark, folder, "feed_pages")
    out = job_dir(spark, "feed_stores")
    store.write_version(feedsrc.unusable_fetches(feedsrc.parse_fetches(feed, "stores")), f"{out}/quarantine")
    path = store.write_version(feedsrc.stores_table(feed), f"{out}/stores")
    return spark.read.parquet(path)


def feed_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sale records of the feed, one row per array element; unusable sales
    pages are quarantined."""
    feed = load(spark, folder, "feed_pages")
    out = job_dir(spark, "feed_sales")
    store.write_version(feedsrc.unusable_fetches(feedsrc.parse_fetches(feed, "sales")), f"{out}/quarantine")
    return feedsrc.sales_records(feed)


def feed_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return feedsrc.page_audit(load(spark, folder, "feed_pages"))


def sales_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed into the sales log and save it as a new table version.

    The saved table only becomes visible once complete, so a stopped run
    leaves the previous version whole; an unchanged input reuses the saved
    version instead of writing an identical one.
    """
    log = load(spark, folder, "store_sales")
    feed = load(spark, folder, "feed_pages")
    merged = upsert_sales(log, feedsrc.sales_records(feed))
    tag = store.input_fingerprint(log, feed)
    path = store.save_or_reuse(merged, job_dir(spark, "sales_log"), tag)
    return spark.read.parquet(path)


def retail_combined_job(spark: SparkSession, folder: str) -> DataFrame:
    """Join sales to items and stores and save the wide table."""
    path = store.write_version(combined_from(spark, folder), job_dir(spark, "retail_combined"))
    return spark.read.parquet(path)


def save_clean_and_quarantine(spark: SparkSession, folder: str, table: str) -> tuple[DataFrame, DataFrame]:
    """Save the clean sales and the sales with unreadable dates as two tables.

    Both come from one saved copy of the combined sales with their parsed
    dates, so the merge and the joins run once. Returns the two as saved."""
    staged = store.write_version(parse_combined(combined_from(spark, folder)), f"{table}/parsed")
    parsed = spark.read.parquet(staged)
    clean = store.write_version(clean_parsed(parsed), f"{table}/clean")
    quarantine = store.write_version(date_quarantine(parsed), f"{table}/quarantine")
    return spark.read.parquet(clean), spark.read.parquet(quarantine)


def clean_store_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the combined sales and return them in time order; sales with
    unreadable dates go to a quarantine table beside the clean one."""
    clean, _ = save_clean_and_quarantine(spark, folder, job_dir(spark, "clean_store"))
    return spread(clean, "sale_date", "sale_id", ordered=True).orderBy("sale_date", "sale_id")


def sales_date_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """The combined sales whose date is missing or unreadable, with its raw text."""
    return save_clean_and_quarantine(spark, folder, job_dir(spark, "sales_date_quarantine"))[1]


def monthly_sales_total_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_totals(clean_from(spark, folder))


def store_daily_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return store_daily(clean_from(spark, folder))


def store_item_monthly_job(spark: SparkSession, folder: str) -> DataFrame:
    return store_item_monthly(clean_from(spark, folder))


def store_item_weekly_job(spark: SparkSession, folder: str) -> DataFrame:
    return store_item_weekly(clean_from(spark, folder))


def brand_sales_by_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return brand_ranks(clean_from(spark, folder))


def sales_change_log_job(spark: SparkSession, folder: str) -> DataFrame:
    feed = feedsrc.sales_records(load(spark, folder, "feed_pages"))
    return change_log(load(spark, folder, "store_sales"), feed)


def store_best_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return store_best_month(clean_from(spark, folder))


def store_weekday_job(spark: SparkSession, folder: str) -> DataFrame:
    return weekday_profile(clean_from(spark, folder))


def sales_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the landed sales log and quarantine rows with unreadable dates."""
    sales = load(spark, folder, "store_sales")
    feed = load(spark, folder, "feed_pages")
    bad = sales.where(parse_sale_date(F.col("sale_date")).isNull())
    store.write_version(bad, job_dir(spark, "sales_quality") + "/bad_dates")
    return quality_report(
        sales, feedsrc.items_table(feed).select("item_id"), feedsrc.stores_table(feed).select("store_id")
    )


# --- saved copies and exports ----------------------------------------------

COMBINED_SCHEMA = (
    "sale_id bigint, item bigint, store bigint, sale_amount double, sale_date string, "
    "item_id bigint, item_brand string, item_name string, item_price double, item_upc12 string, "
    "item_upc14 string, store_id bigint, store_address string, store_zipcode string, "
    "store_city string, store_state string"
)
COMBINED_STRUCT = T.StructType(
    [
        T.StructField(n, {"bigint": T.LongType(), "double": T.DoubleType(), "string": T.StringType()}[t])
        for n, t in (part.strip().split(" ") for part in COMBINED_SCHEMA.split(","))
    ]
)
CACHE_PARTS = ("items", "stores", "sales")


def cached_sources(spark: SparkSession, folder: str, table: str, refresh: bool = False) -> dict[str, DataFrame]:
    """Items, stores and merged sales served from saved copies under ``table``.

    The three copies are written into one version folder, each by its own
    Spark write (with its own completion marker), and the version is marked
    complete only after all three finished. If the newest complete version
    exists and ``refresh`` is false it is used as saved; otherwise all three
    are rebuilt, so one incomplete copy always rebuilds the set.
    """
    current = None if refresh else store.latest_version(spark, table)
    if current is not None and not all(store.is_complete(spark, f"{current}/{p}") for p in CACHE_PARTS):
        current = None
    if current is None:
        feed = load(spark, folder, "feed_pages")
        built = {
            "items": feedsrc.items_table(feed),
            "stores": feedsrc.stores_table(feed),
            "sales": upsert_sales(load(spark, folder, "store_sales"), feedsrc.sales_records(feed)),
        }
        current = f"{table.rstrip('/')}/{store.new_version_name()}"
        for name in CACHE_PARTS:
            built[name].write.mode("errorifexists").parquet(f"{current}/{name}")
        store.write_marker(spark, f"{current}/{store.MARKER}")
    return {name: spark.read.parquet(f"{current}/{name}") for name in CACHE_PARTS}


def retail_cache_job(spark: SparkSession, folder: str, refresh: bool = False) -> DataFrame:
    """The combined sales computed from the saved copies."""
    parts = cached_sources(spark, folder, input_dir(spark, "retail_cache", folder), refresh=refresh)
    return combine(parts["sales"], parts["items"], parts["stores"])


def combined_csv_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export the combined sales as headered CSV and return them read back
    with the declared schema."""
    path = write_csv(combined_from(spark, folder), job_dir(spark, "combined_csv_export"))
    return read_csv(spark, path, COMBINED_STRUCT)


def average_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    """Average rank of every merged sale by units sold (nulls get no rank)."""
    sales = merged_sales(spark, folder).select("sale_id", "sale_amount")
    return average_rank(sales, "sale_amount").select("sale_id", "sale_amount", "rank")


# --- reference SQL (DuckDB) --------------------------------------------------
# Plain SQL statements of the same results over the landed tables registered
# as views under their names; tests compare the jobs above with them.


def _feed_records_sql(entity: str, record_type: str) -> str:
    """CTEs <entity>_fetches, <entity>_chosen and <entity>_records."""
    structure = '{"payload":{"page":"BIGINT","max_page":"BIGINT","' + entity + '":[' + record_type + "]}}"
    return f"""
{entity}_fetches AS (
  SELECT fetch_id, page, fetched_at, http_status,
         CASE WHEN body IS NOT NULL AND json_valid(body)
              THEN json_transform(body, '{structure}') END AS j
  FROM feed_pages WHERE entity = '{entity}'
),
{entity}_chosen AS (
  SELECT * FROM {entity}_fetches
  WHERE http_status = 200 AND j.payload.page = page AND j.payload.{entity} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY page ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
{entity}_records AS (
  SELECT page, fetched_at, unnest(j.payload.{entity}) AS r,
         generate_subscripts(j.payload.{entity}, 1) - 1 AS position
  FROM {entity}_chosen
)"""


_ITEM_TYPE = (
    '{"item_id":"BIGINT","item_brand":"VARCHAR","item_name":"VARCHAR","item_price":"DOUBLE",'
    '"item_upc12":"VARCHAR","item_upc14":"VARCHAR"}'
)
_STORE_TYPE = (
    '{"store_id":"BIGINT","store_address":"VARCHAR","store_zipcode":"VARCHAR",'
    '"store_city":"VARCHAR","store_state":"VARCHAR"}'
)
_SALE_TYPE = '{"sale_id":"BIGINT","item":"BIGINT","store":"BIGINT","sale_amount":"DOUBLE","sale_date":"VARCHAR"}'

FEED_CTES_SQL = (
    "WITH"
    + _feed_records_sql("items", _ITEM_TYPE)
    + ","
    + _feed_records_sql("stores", _STORE_TYPE)
    + ","
    + _feed_records_sql("sales", _SALE_TYPE)
    + """,
items AS (
  SELECT r.item_id, r.item_brand, r.item_name, r.item_price, r.item_upc12, r.item_upc14
  FROM items_records WHERE r.item_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r.item_id ORDER BY page DESC, position DESC) = 1
),
stores AS (
  SELECT r.store_id, r.store_address, r.store_zipcode, r.store_city, r.store_state
  FROM stores_records WHERE r.store_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r.store_id ORDER BY page DESC, position DESC) = 1
),
feed_sales AS (
  SELECT r.sale_id, r.item, r.store, r.sale_amount, r.sale_date, page, position, fetched_at
  FROM sales_records
),
merged AS (
  SELECT sale_id, item, store, sale_amount, sale_date,
         CASE WHEN src = 1 THEN 'feed' ELSE 'log' END AS source
  FROM (
    SELECT sale_id, item, store, sale_amount, sale_date, 0 AS src,
           NULL::TIMESTAMP AS fetched_at, NULL::BIGINT AS page, NULL::BIGINT AS position
    FROM store_sales
    UNION ALL
    SELECT sale_id, item, store, sale_amount, sale_date, 1, fetched_at, page, position FROM feed_sales
  )
  QUALIFY row_number() OVER (
    PARTITION BY sale_id ORDER BY src DESC, fetched_at DESC NULLS LAST, page DESC NULLS LAST,
             position DESC NULLS LAST) = 1
),
combined AS (
  SELECT m.sale_id, m.item, m.store, m.sale_amount, m.sale_date,
         i.item_id, i.item_brand, i.item_name, i.item_price, i.item_upc12, i.item_upc14,
         s.store_id, s.store_address, s.store_zipcode, s.store_city, s.store_state
  FROM merged m LEFT JOIN items i ON m.item = i.item_id LEFT JOIN stores s ON m.store = s.store_id
),
parsed AS (
  SELECT *, coalesce(
      CASE WHEN regexp_matches(trim(sale_date),
                 '^[A-Za-z]{3}, [0-9]{2} [A-Za-z]{3} [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} GMT$')
           THEN try_strptime(substr(trim(sale_date), 6), '%d %b %Y %H:%M:%S GMT') END,
      CASE WHEN regexp_matches(trim(sale_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
           THEN try_strptime(trim(sale_date), '%Y-%m-%d') END) AS ts
  FROM combined
),
clean AS (
  SELECT store_id, item_id, sale_id, ts AS sale_date, sale_amount, item_price,
         sale_amount * item_price AS sales_total, month(ts) AS month, dayname(ts) AS day_of_week
  FROM parsed WHERE ts IS NOT NULL
)
"""
)

MONTHLY_SALES_TOTAL_SQL = (
    FEED_CTES_SQL
    + """,
months AS (
  SELECT last_day(m::DATE) AS period
  FROM (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM clean),
       generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH) AS g(m)
),
agg AS (
  SELECT last_day(sale_date::DATE) AS period, sum(sales_total) AS total,
         sum(sale_amount) AS units, count(*) AS sales
  FROM clean GROUP BY 1
)
SELECT months.period, coalesce(total, 0) AS total, coalesce(units, 0) AS units,
       coalesce(sales, 0) AS sales
FROM months LEFT JOIN agg USING (period)
"""
)

SALES_LOG_UPSERT_SQL = FEED_CTES_SQL + "SELECT * FROM merged"

RETAIL_COMBINED_SQL = FEED_CTES_SQL + "SELECT * FROM combined"

STORE_WEEKDAY_PROFILE_SQL = (
    FEED_CTES_SQL
    + """
SELECT day_of_week, count(*) AS sales, coalesce(sum(sale_amount), 0) AS units,
       coalesce(sum(sales_total), 0) AS value, avg(sale_amount) AS mean_amount
FROM clean GROUP BY day_of_week
"""
)

STORE_BEST_MONTH_SQL = (
    FEED_CTES_SQL
    + """,
monthly AS (
  SELECT store_id, last_day(sale_date::DATE) AS period, sum(sales_total) AS value
  FROM clean WHERE store_id IS NOT NULL GROUP BY 1, 2 HAVING sum(sales_total) IS NOT NULL
)
SELECT store_id, period AS best_month, value, months FROM (
  SELECT *, count(*) OVER (PARTITION BY store_id) AS months,
         row_number() OVER (PARTITION BY store_id ORDER BY value DESC, period) AS rn
  FROM monthly)
WHERE rn = 1
"""
)

FEED_PAGE_AUDIT_SQL = (
    "WITH"
    + _feed_records_sql("items", _ITEM_TYPE)
    + ","
    + _feed_records_sql("stores", _STORE_TYPE)
    + ","
    + _feed_records_sql("sales", _SALE_TYPE)
    + """,
fetches AS (
  SELECT 'items' AS entity, fetch_id, page, fetched_at, http_status,
         j.payload.page AS pp, j.payload.max_page AS max_page, len(j.payload.items) AS n FROM items_fetches
  UNION ALL
  SELECT 'stores', fetch_id, page, fetched_at, http_status, j.payload.page, j.payload.max_page,
         len(j.payload.stores) FROM stores_fetches
  UNION ALL
  SELECT 'sales', fetch_id, page, fetched_at, http_status, j.payload.page, j.payload.max_page,
         len(j.payload.sales) FROM sales_fetches
),
marked AS (
  SELECT *, (http_status = 200 AND pp = page AND n IS NOT NULL) IS TRUE AS usable FROM fetches
),
per_page AS (
  SELECT entity, page, count(*) AS fetches,
         arg_max(fetch_id, (fetched_at, fetch_id)) FILTER (WHERE usable) AS chosen_fetch_id,
         arg_max(n, (fetched_at, fetch_id)) FILTER (WHERE usable) AS records
  FROM marked GROUP BY entity, page
),
limits AS (
  SELECT entity, max(max_page) AS max_page FROM marked WHERE usable GROUP BY entity
),
expected AS (
  SELECT entity, g.page FROM limits, generate_series(1, max_page) AS g(page)
)
SELECT entity, page, fetches, chosen_fetch_id, records,
       CASE WHEN chosen_fetch_id IS NOT NULL THEN 'ok' ELSE 'unusable' END AS status
FROM per_page
UNION ALL
SELECT e.entity, e.page, 0, NULL, NULL, 'missing'
FROM expected e ANTI JOIN per_page p ON e.entity = p.entity AND e.page = p.page
"""
)

STORE_DAILY_SALES_SQL = (
    FEED_CTES_SQL
    + """,
kept AS (SELECT * FROM clean WHERE store_id IS NOT NULL),
days AS (
  SELECT store_id, g.d::DATE AS day
  FROM (SELECT store_id, min(sale_date::DATE) AS lo, max(sale_date::DATE) AS hi FROM kept GROUP BY 1),
       generate_series(lo, hi, INTERVAL 1 DAY) AS g(d)
),
agg AS (
  SELECT store_id, sale_date::DATE AS day, sum(sale_amount) AS units, sum(sales_total) AS value,
         count(*) AS sales, avg(sale_amount) AS mean_amount
  FROM kept GROUP BY 1, 2
)
SELECT store_id, day, coalesce(units, 0) AS units, coalesce(value, 0) AS value,
       coalesce(sales, 0) AS sales, mean_amount
FROM days LEFT JOIN agg USING (store_id, day)
"""
)

STORE_ITEM_MONTHLY_SALES_SQL = (
    FEED_CTES_SQL
    + """,
kept AS (SELECT * FROM clean WHERE store_id IS NOT NULL AND item_id IS NOT NULL),
months AS (
  SELECT store_id, item_id, last_day(g.m::DATE) AS period
  FROM (SELECT store_id, item_id, min(sale_date) AS lo, max(sale_date) AS hi FROM kept GROUP BY 1, 2),
       generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH) AS g(m)
),
agg AS (
  SELECT store_id, item_id, last_day(sale_date::DATE) AS period, count(*) AS sales,
         sum(sale_amount) AS units, sum(sales_total) AS value
  FROM kept GROUP BY 1, 2, 3
)
SELECT store_id, item_id, period, coalesce(sales, 0) AS sales, coalesce(units, 0) AS units,
       coalesce(value, 0) AS value
FROM months LEFT JOIN agg USING (store_id, item_id, period)
"""
)

STORE_ITEM_WEEKLY_SALES_SQL = (
    FEED_CTES_SQL
    + """,
kept AS (
  SELECT *, date_trunc('week', sale_date)::DATE + 6 AS period FROM clean
  WHERE store_id IS NOT NULL AND item_id IS NOT NULL
),
weeks AS (
  SELECT store_id, item_id, g.w::DATE AS period
  FROM (SELECT store_id, item_id, min(period) AS lo, max(period) AS hi FROM kept GROUP BY 1, 2),
       generate_series(lo, hi, INTERVAL 7 DAY) AS g(w)
)
SELECT store_id, item_id, period, count(sale_id) AS sales, coalesce(sum(sale_amount), 0) AS units,
       coalesce(sum(sales_total), 0) AS value
FROM weeks LEFT JOIN kept USING (store_id, item_id, period) GROUP BY ALL
"""
)

BRAND_SALES_BY_STATE_SQL = (
    FEED_CTES_SQL
    + """,
sold AS (
  SELECT upper(trim(store_state)) AS state, lower(trim(item_brand)) AS brand, sale_amount, sale_amount * item_price AS total
  FROM parsed WHERE ts IS NOT NULL
),
totals AS (
  SELECT state, brand, count(*) AS sales, coalesce(sum(sale_amount), 0) AS units, coalesce(sum(total), 0) AS value
  FROM sold WHERE state <> '' AND brand <> '' GROUP BY state, brand
)
SELECT state, brand, sales, units, value, value / nullif(sum(value) OVER (PARTITION BY state), 0) AS share,
       1 + (SELECT count(*) FROM totals o WHERE o.state = t.state AND round(o.value, 2) > round(t.value, 2)) AS rank
FROM totals t
"""
)

SALES_CHANGE_LOG_SQL = (
    FEED_CTES_SQL
    + """,
old AS (SELECT DISTINCT * FROM store_sales)
SELECT m.sale_id, CASE WHEN o.sale_id IS NULL THEN 'added' ELSE 'changed' END AS change,
       o.item AS old_item, o.store AS old_store, o.sale_amount AS old_sale_amount, o.sale_date AS old_sale_date,
       m.item, m.store, m.sale_amount, m.sale_date
FROM merged m LEFT JOIN old o ON m.sale_id = o.sale_id
WHERE m.source = 'feed' AND m.sale_id IS NOT NULL
  AND (o.sale_id IS NULL OR (m.item, m.store, m.sale_amount, m.sale_date)
       IS DISTINCT FROM (o.item, o.store, o.sale_amount, o.sale_date))
"""
)

AVERAGE_RANK_SQL = (
    FEED_CTES_SQL
    + """
SELECT sale_id, sale_amount,
       CASE WHEN sale_amount IS NOT NULL THEN
         (count(sale_amount) OVER (ORDER BY sale_amount RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
          - count(*) OVER (PARTITION BY sale_amount))
         + (count(*) OVER (PARTITION BY sale_amount) + 1) / 2.0 END AS rank
FROM merged
"""
)

CLEAN_STORE_SQL = (
    FEED_CTES_SQL
    + """
SELECT store_id, item_id, sale_id, ts AS sale_date, sale_amount, item_upc14, item_upc12, item_brand,
       item_name, item_price, store_address, store_zipcode, store_city, store_state,
       month(ts) AS month, dayname(ts) AS day_of_week, sale_amount * item_price AS sales_total
FROM parsed WHERE ts IS NOT NULL
"""
)

SALES_DATE_QUARANTINE_SQL = FEED_CTES_SQL + "SELECT * EXCLUDE (ts) FROM parsed WHERE ts IS NULL"

SALES_QUALITY_REPORT_SQL = (
    FEED_CTES_SQL
    + """,
log AS (
  SELECT sale_id, item, store, CASE WHEN NOT isnan(sale_amount) THEN sale_amount END AS sale_amount,
         sale_date, coalesce(
      CASE WHEN regexp_matches(trim(sale_date),
                 '^[A-Za-z]{3}, [0-9]{2} [A-Za-z]{3} [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} GMT$')
           THEN try_strptime(substr(trim(sale_date), 6), '%d %b %Y %H:%M:%S GMT') END,
      CASE WHEN regexp_matches(trim(sale_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
           THEN try_strptime(trim(sale_date), '%Y-%m-%d') END) AS ts
  FROM store_sales
),
totals AS (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE item IS NULL) AS null_item,
         count(*) FILTER (WHERE store IS NULL) AS null_store,
         count(*) FILTER (WHERE sale_amount IS NULL) AS null_amount,
         count(*) FILTER (WHERE sale_amount < 0) AS negative_amount,
         count(*) FILTER (WHERE ts IS NULL) AS bad_date,
         count(*) FILTER (WHERE item IS NOT NULL AND item NOT IN (SELECT item_id FROM items)) AS unknown_item,
         count(*) FILTER (WHERE store IS NOT NULL AND store NOT IN (SELECT store_id FROM stores)) AS unknown_store
  FROM log
),
dist AS (
  SELECT count(*) AS distinct_rows
  FROM (SELECT DISTINCT sale_id, item, store, sale_amount, sale_date FROM log)
)
SELECT rows, distinct_rows, rows - distinct_rows AS repeated_rows, null_item, null_store, null_amount,
       negative_amount, bad_date, unknown_item, unknown_store
FROM totals, dist
"""
)

FEED_ITEMS_LOAD_SQL = FEED_CTES_SQL + "SELECT * FROM items"

FEED_STORES_LOAD_SQL = FEED_CTES_SQL + "SELECT * FROM stores"

FEED_SALES_LOAD_SQL = FEED_CTES_SQL + "SELECT * FROM feed_sales"
