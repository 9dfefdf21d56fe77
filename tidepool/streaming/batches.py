"""Exactly-once micro-batch output for ``foreachBatch`` sinks.

Structured Streaming replays a micro-batch after a failure, so a sink must
make each batch's output visible once. Each batch writes a new folder named
``batch=<id>-<random>`` under the sink; Spark's committer marks the folder
complete only after all its tasks committed. A batch whose complete folder
already exists is skipped on replay, an incomplete folder from a stopped run
is ignored by readers, and readers take one complete folder per batch id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources import store


def _batch_id(name: str) -> int | None:
    if not name.startswith("batch="):
        return None
    try:
        return int(name[len("batch=") :].split("-", 1)[0])
    except ValueError:
        return None


def committed(spark: SparkSession, sink: str) -> dict[int, str]:
    """Batch id -> path of its complete output folder."""
    out: dict[int, str] = {}
    for name in store.list_dirs(spark, sink):
        bid = _batch_id(name)
        if bid is not None and bid not in out and store.is_complete(spark, f"{sink}/{name}"):
            out[bid] = f"{sink}/{name}"
    return out


def is_committed(spark: SparkSession, sink: str, batch_id: int) -> bool:
    return batch_id in committed(spark, sink)


def write_batch(df: DataFrame, sink: str, batch_id: int) -> str:
    """Write one micro-batch's output as a new folder and return its path."""
    path = f"{sink.rstrip('/')}/batch={batch_id:012d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_committed(spark: SparkSession, sink: str, schema, below: int | None = None) -> DataFrame:
    """All committed batch outputs (optionally only batches before ``below``),
    with the batch id as column ``_batch``."""
    parts = committed(spark, sink)
    paths = [(bid, p) for bid, p in sorted(parts.items()) if below is None or bid < below]
    if not paths:
        return spark.createDataFrame([], schema).withColumn("_batch", F.lit(None).cast("long"))
    rows = spark.read.schema(schema).parquet(*[p for _, p in paths])
    batch = F.regexp_extract(F.input_file_name(), r"batch=(\d+)-", 1).cast("long")
    return rows.withColumn("_batch", batch)


def run_available(query_builder, checkpoint: str):
    """Start a stream over everything available now and wait for it to end."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
