"""Temperature readings as a stream: exactly-once deduplicated landing and
hourly statistics that stay correct as late readings arrive.

Readings may arrive days after they were observed and may be delivered more
than once; the first delivery of a reading_id is the reading. The input is any streaming DataFrame of
readings in arrival order (a message queue in production, a folder of files
in tests).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.plans.temps import READING_COLUMNS, first_deliveries
from tidepool.sources.tables import null_if_nan
from tidepool.streaming import batches

READING_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("observed_at", T.TimestampNTZType()),
        T.StructField("temp", T.DoubleType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)


def land_batch(spark: SparkSession, batch: DataFrame, sink: str, batch_id: int) -> DataFrame:
    """Append this micro-batch's new readings to the readings table at
    ``sink`` and return them: per reading_id the earliest delivery in the
    batch, unless an earlier batch already landed that reading_id. A replayed
    batch returns what it landed the first time."""
    done = batches.committed(spark, sink)
    if batch_id in done:
        return spark.read.schema(READING_SCHEMA).parquet(done[batch_id])
    fresh = first_deliveries(batch.withColumn("temp", null_if_nan(F.col("temp"))))
    # Earlier batches are searched only within this batch's reading_id
    # range. The test is exact, and because every batch is written sorted
    # by reading_id, Parquet row-group statistics skip most earlier files.
    bounds = fresh.agg(F.min("reading_id").alias("lo"), F.max("reading_id").alias("hi")).first()
    if bounds["lo"] is None:
        return fresh.select(*READING_COLUMNS)
    seen = (
        batches.read_committed(spark, sink, READING_SCHEMA, below=batch_id)
        .where(F.col("reading_id").between(bounds["lo"], bounds["hi"]))
        .select("reading_id")
    )
    new = fresh.join(seen, "reading_id", "left_anti").select(*READING_COLUMNS)
    path = batches.write_batch(new.sortWithinPartitions("reading_id"), sink, batch_id)
    return spark.read.schema(READING_SCHEMA).parquet(path)


def _dedupe_batch(spark: SparkSession, sink: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        land_batch(spark, batch, sink, batch_id)

    return apply


def land_readings(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append each reading to the readings table at ``sink`` once: the first
    delivery, with NaN temperatures as null. The checkpoint records the
    stream offsets, and committed batch folders make a replay a no-op."""
    spark = stream.sparkSession
    batches.run_available(stream.writeStream.foreachBatch(_dedupe_batch(spark, sink)), checkpoint)


def readings_table(spark: SparkSession, sink: str) -> DataFrame:
    return batches.read_committed(spark, sink, READING_SCHEMA).drop("_batch")


HOURLY_STATE = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("hour", T.TimestampNTZType()),
        T.StructField("n", T.LongType()),
        T.StructField("temp_min", T.DoubleType()),
        T.StructField("temp_max", T.DoubleType()),
        T.StructField("temp_sum", T.DoubleType()),
    ]
)


def _hour(ts: str):
    return F.date_trunc("hour", ts).cast("timestamp_ntz")


def hourly_deltas(readings: DataFrame) -> DataFrame:
    """Count, min, max and sum of the non-null temperatures per station and
    hour of a set of readings; deltas of disjoint sets combine exactly."""
    return readings.groupBy("station_id", _hour("observed_at").alias("hour")).agg(
        F.count("temp").alias("n"),
        F.min("temp").alias("temp_min"),
        F.max("temp").alias("temp_max"),
        F.sum("temp").alias("temp_sum"),
    )


def _hourly_batch(spark: SparkSession, sink: str):
    readings_sink, deltas_sink = f"{sink}/readings", f"{sink}/deltas"

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batches.is_committed(spark, deltas_sink, batch_id):
            return
        landed = land_batch(spark, batch, readings_sink, batch_id)
        batches.write_batch(hourly_deltas(landed), deltas_sink, batch_id)

    return apply


def maintain_hourly(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Keep hourly statistics at ``sink`` up to date as readings arrive.

    Every micro-batch lands its new readings once (see :func:`land_batch`)
    and appends their hourly deltas, so a reading however late updates its
    hour, and a re-delivery never counts twice. A replay after a stop skips
    the committed parts of a batch.
    """
    spark = stream.sparkSession
    batches.run_available(stream.writeStream.foreachBatch(_hourly_batch(spark, sink)), checkpoint)


def hourly_table(spark: SparkSession, sink: str) -> DataFrame:
    """Current hourly statistics: the deltas of all committed batches
    combined per station and hour (partial aggregation combines them
    map-side before the shuffle)."""
    deltas = batches.read_committed(spark, sink + "/deltas", HOURLY_STATE)
    s = deltas.groupBy("station_id", "hour").agg(
        F.sum("n").alias("n"),
        F.min("temp_min").alias("temp_min"),
        F.max("temp_max").alias("temp_max"),
        F.sum("temp_sum").alias("temp_sum"),
    )
    return s.select(
        "station_id",
        "hour",
        "n",
        F.when(F.col("n") > 0, F.col("temp_min")).alias("temp_min"),
        F.when(F.col("n") > 0, F.col("temp_max")).alias("temp_max"),
        F.when(F.col("n") > 0, F.col("temp_sum") / F.col("n")).alias("temp_mean"),
    )


def hourly_batch(readings: DataFrame) -> DataFrame:
    """The same hourly statistics computed on a whole table of readings."""
    rd = first_deliveries(readings.withColumn("temp", null_if_nan(F.col("temp"))))
    return rd.groupBy("station_id", _hour("observed_at").alias("hour")).agg(
        F.count("temp").alias("n"),
        F.min("temp").alias("temp_min"),
        F.max("temp").alias("temp_max"),
        F.avg("temp").alias("temp_mean"),
    )
