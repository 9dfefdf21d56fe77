"""Applying fetched feed pages to the sales table as they arrive.

Each micro-batch of fetched pages is validated like the batch loader does;
usable sales fetches append their records, with fetch id, fetch time, page
and position, to a log of feed versions (a fetch without records appends one
row without a position), and unusable fetches go to a quarantine. The current sales table is the starting sales log merged with
the logged versions: per page only its chosen fetch counts (the latest usable
one), and per sale the newest version wins. Resolving at read time makes the
result independent of batch sizes and restarts, and equal to the batch merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.plans.retail import upsert_sales
from tidepool.sources import feed as feedsrc
from tidepool.streaming import batches

FEED_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("entity", T.StringType()),
        T.StructField("page", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)
VERSION_SCHEMA = T.StructType(
    [
        *feedsrc.SALE_RECORD.fields,
        T.StructField("page", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("fetch_id", T.LongType()),
    ]
)


def _apply_batch(spark: SparkSession, log: str, quarantine: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        if batches.is_committed(spark, log, batch_id):
            return
        parsed = feedsrc.parse_fetches(batch, "sales")
        batches.write_batch(feedsrc.unusable_fetches(parsed), quarantine, batch_id)
        records = parsed.where("usable").select(
            "fetch_id", "page", "fetched_at", F.posexplode_outer("records").alias("position", "r")
        )
        versions = records.select(
            *[F.col(f"r.{c}").alias(c) for c in feedsrc.SALE_RECORD.fieldNames()],
            "page",
            F.col("position").cast("int").alias("position"),
            "fetched_at",
            "fetch_id",
        )
        batches.write_batch(versions, log, batch_id)

    return apply


def apply_feed_stream(stream: DataFrame, log: str, quarantine: str, checkpoint: str) -> None:
    """Run the stream of fetched pages until everything available is applied."""
    spark = stream.sparkSession
    batches.run_available(stream.writeStream.foreachBatch(_apply_batch(spark, log, quarantine)), checkpoint)


def current_sales(spark: SparkSession, base: DataFrame, log: str) -> DataFrame:
    """The sales table: ``base`` merged with every committed feed version."""
    versions = batches.read_committed(spark, log, VERSION_SCHEMA).drop("_batch")
    chosen = versions.groupBy("page").agg(F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id"))
    records = versions.join(chosen, ["page", "fetch_id"], "left_semi").where(F.col("position").isNotNull())
    return upsert_sales(base, records)
