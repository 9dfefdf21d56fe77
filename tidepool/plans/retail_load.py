"""The whole retail load in one run: from raw feed pages to clean sales and
monthly totals, with an account of every row on the way."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.plans import retail
from tidepool.session import job_dir
from tidepool.sources import feed as feedsrc
from tidepool.sources import store
from tidepool.sources.tables import load

def row_account(parts: dict[str, dict[str, list[DataFrame]]]) -> DataFrame:
    """Rows that went into each stage, came out of it and were rejected.

    ``parts`` names the tables to count as ``rows_in``, ``rows_out`` and ``rejected``.
    What is left, repeats and older versions, is ``replaced``. A stage without
    rows has zeros. No column of a counted table is read."""
    spark = next(iter(parts.values()))["rows_in"][0].sparkSession
    names = spark.createDataFrame([(stage, "") for stage in parts], "stage string, side string")
    rows = [
        table.select(F.lit(stage).alias("stage"), F.lit(side).alias("side"))
        for stage, sides in parts.items()
        for side, tables in sides.items()
        for table in tables
    ]
    sides = ("rows_in", "rows_out", "rejected")
    counts = reduce(DataFrame.unionByName, rows, names).groupBy("stage").agg(
        *[F.count_if(F.col("side") == side).alias(side) for side in sides]
    )
    return counts.withColumn("replaced", F.expr("rows_in - rows_out - rejected"))


def load_retail(spark: SparkSession, log: DataFrame, feed: DataFrame, table: str) -> DataFrame:
    """Build all retail tables as one new version of ``table``; returns its row account.

    Each table is made from those saved before it: ``items``, ``stores``, ``sales``,
    ``combined``, ``clean`` and ``monthly``. Unusable pages, records without an id
    and sales without a readable date go to ``rejected``. The version is marked
    complete last, so :func:`current_tables` serves the previous one after a failure."""
    version = f"{table.rstrip('/')}/{store.new_version_name()}"

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{version}/{name}")
        return spark.read.schema(df.schema).parquet(f"{version}/{name}")

    other = feed.where(~F.col("entity").isin(*feedsrc.RECORDS))
    unusable = other.select("fetch_id", "entity", "page", "fetched_at", "http_status", F.lit("unknown_entity").alias("reason"))
    chosen, records, nameless = [], {}, {}
    for entity, id_col in (("items", "item_id"), ("stores", "store_id"), ("sales", "sale_id")):
        fetches = saved(feedsrc.parse_fetches(feed, entity), f"fetches/{entity}")
        unusable = unusable.unionByName(feedsrc.unusable_fetches(fetches))
        chosen.append(feedsrc.chosen_fetches(fetches))
        records[entity] = feedsrc.page_records(chosen[-1])
        nameless[entity] = saved(records[entity].where(F.col(id_col).isNull()), f"rejected/{entity}")
    unusable = saved(unusable, "rejected/pages")

    items = saved(feedsrc.latest_per_id(records["items"], "item_id", feedsrc.ITEM_RECORD.fieldNames()), "items")
    stores = saved(feedsrc.latest_per_id(records["stores"], "store_id", feedsrc.STORE_RECORD.fieldNames()), "stores")
    sales = saved(retail.upsert_sales(log, records["sales"].where("sale_id is not null")), "sales")
    combined = saved(retail.combine(sales, items, stores), "combined")
    clean = saved(retail.clean_sales(combined), "clean")
    undated = saved(retail.date_quarantine(retail.parse_combined(combined)), "rejected/dates")
    saved(retail.monthly_totals(clean), "monthly")

    account = row_account({
        "pages": {"rows_in": [feed], "rows_out": chosen, "rejected": [unusable]},
        "items": {"rows_in": [records["items"]], "rows_out": [items], "rejected": [nameless["items"]]},
        "stores": {"rows_in": [records["stores"]], "rows_out": [stores], "rejected": [nameless["stores"]]},
        "sales": {"rows_in": [log, records["sales"]], "rows_out": [sales], "rejected": [nameless["sales"]]},
        "clean": {"rows_in": [combined], "rows_out": [clean], "rejected": [undated]},
    })
    account = saved(account, "account")
    store.write_marker(spark, f"{version}/{store.MARKER}")
    return account


def current_tables(spark: SparkSession, table: str) -> dict[str, DataFrame]:
    """The tables of the newest complete load; none before the first one."""
    version = store.latest_version(spark, table)
    names = ("items", "stores", "sales", "combined", "clean", "monthly", "account")
    return {name: spark.read.parquet(f"{version}/{name}") for name in names} if version else {}


def retail_full_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole load and return how many rows each stage took, kept, rejected and replaced."""
    return load_retail(spark, load(spark, folder, "store_sales"), load(spark, folder, "feed_pages"), job_dir(spark, "retail_load"))


# --- reference SQL (DuckDB) --------------------------------------------------

RETAIL_FULL_LOAD_SQL = (
    retail.FEED_CTES_SQL
    + """,
usable AS (
  SELECT 'items' AS entity, page FROM items_fetches
  WHERE http_status = 200 AND j.payload.page = page AND j.payload.items IS NOT NULL
  UNION ALL SELECT 'stores', page FROM stores_fetches
  WHERE http_status = 200 AND j.payload.page = page AND j.payload.stores IS NOT NULL
  UNION ALL SELECT 'sales', page FROM sales_fetches
  WHERE http_status = 200 AND j.payload.page = page AND j.payload.sales IS NOT NULL
),
account(stage, rows_in, rows_out, rejected) AS (
  SELECT 'pages', (SELECT count(*) FROM feed_pages), (SELECT count(*) FROM (SELECT DISTINCT * FROM usable)),
         (SELECT count(*) FROM feed_pages) - (SELECT count(*) FROM usable)
  UNION ALL SELECT 'items', count(*), (SELECT count(*) FROM items), count(*) FILTER (WHERE r.item_id IS NULL) FROM items_records
  UNION ALL SELECT 'stores', count(*), (SELECT count(*) FROM stores), count(*) FILTER (WHERE r.store_id IS NULL) FROM stores_records
  UNION ALL SELECT 'sales', count(*) + (SELECT count(*) FROM store_sales),
         (SELECT count(*) FROM merged WHERE sale_id IS NOT NULL), count(*) FILTER (WHERE sale_id IS NULL) FROM feed_sales
  UNION ALL SELECT 'clean', count(*), count(ts), count(*) - count(ts) FROM parsed WHERE sale_id IS NOT NULL
)
SELECT *, rows_in - rows_out - rejected AS replaced FROM account
"""
)
