"""Per-group winners and top-k without sorting a whole group in one task.

``best_per_group`` is a grouped ``max_by``: it is reduced map-side, so a key
that holds a third of all rows never sits in one task. ``top_k_per_group``
first keeps the k best rows inside salted sub-groups, then ranks the at most
``k * salts`` survivors of each group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _earliest_key(df: DataFrame, col: str) -> Column:
    """A column that is larger for earlier values of ``col`` (for tie-breaks)."""
    dtype = df.schema[col].dataType
    if isinstance(dtype, T.DateType):
        return -F.unix_date(F.col(col))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return -F.unix_micros(F.col(col).cast("timestamp"))
    return -F.col(col)


def best_per_group(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    tiebreak: str,
    largest: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per group: the row with the largest (or smallest) non-null
    ``value``, ties to the smallest ``tiebreak``. Returns by, tiebreak, value
    and ``keep`` columns."""
    rows = df.where(F.col(value).isNotNull())
    score = F.col(value) if largest else -F.col(value)
    order = F.struct(score.alias("s"), _earliest_key(rows, tiebreak).alias("t"))
    payload = F.struct(*[F.col(c) for c in (tiebreak, value, *keep)])
    return (
        rows.groupBy(*by)
        .agg(F.max_by(payload, order).alias("_w"))
        .select(*by, *[F.col(f"_w.{c}").alias(c) for c in (tiebreak, value, *keep)])
    )


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt_col: str,
    salts: int = 32,
    rank_col: str = "pos",
) -> DataFrame:
    """The first ``k`` rows of every group under ``order`` with a 1-based rank.

    Rows are first ranked inside (group, hash(salt_col) mod salts) so that a
    hot group is sorted by many tasks; only the k best of each sub-group go on
    to the final per-group ranking. ``order`` must be a total order (include a
    unique column last) for the result to be deterministic.
    """
    salt = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salts))
    stage = df.withColumn("_salt", salt)
    w1 = Window.partitionBy(*by, "_salt").orderBy(*order)
    pre = stage.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(*by).orderBy(*order)
    return (
        pre.withColumn(rank_col, F.row_number().over(w2))
        .where(F.col(rank_col) <= k)
        .drop("_salt", "_r")
    )
