"""Intermediate tables in the cluster's shared checkpoint folder.

Iterative operators cut their lineage with :func:`save`: a written table can
be read again after executors are lost, and it takes less room than cached or
checkpointed rows. :func:`release` removes a table of this run that a newer
one has replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidepool.session import job_dir

_saved: dict[int, tuple[DataFrame, str]] = {}


def save(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder that every executor reaches; read it back."""
    spark = df.sparkSession
    path = f"{job_dir(spark, 'llm')}/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    out = spark.read.schema(df.schema).parquet(path)
    _saved[id(out)] = (out, path)
    return out


def release(df: DataFrame) -> None:
    """Delete a table that :func:`save` wrote earlier in this run.

    Nothing that still has to be computed may depend on it."""
    known = _saved.pop(id(df), None)
    if known is not None:
        spark: SparkSession = df.sparkSession
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(known[1])
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
