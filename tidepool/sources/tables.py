"""Typed access to the landed Parquet tables.

Each table lives at ``<folder>/<name>.parquet``. Floating-point NaN is turned
into null on entry, because NaN compares greater than every number in Spark
and is not null, while the analyses treat it as a missing value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.session import prepare


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table; the session is set to UTC first."""
    prepare(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def nan_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NaN by null in the given (default: all) floating-point columns."""
    targets = columns or [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    ]
    return df.withColumns({c: null_if_nan(F.col(c)) for c in targets})


def null_if_nan(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with NaN normalised to null."""
    return nan_to_null(read_table(spark, folder, name))
