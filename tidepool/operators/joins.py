"""Join helpers: null-safe key joins with suffixes, lookup decoding, and
attaching one-row summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row summary (a global aggregate) to every row.

    The summary is exactly one row, so broadcasting it is always safe; the
    join is an equality on a constant key.
    """
    key = "_one"
    left = df.withColumn(key, F.lit(1))
    right = one_row.withColumn(key, F.lit(1))
    return left.join(F.broadcast(right), key).drop(key)


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    how: str = "left",
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Join matching null keys to each other, suffixing clashing names.

    This is the matching rule of in-memory table merges, where a missing key
    on both sides counts as equal.
    """
    clash = (set(left.columns) & set(right.columns)) - ({left_on} & {right_on})
    lren = {c: c + suffixes[0] for c in clash}
    rren = {c: c + suffixes[1] for c in clash}
    l2 = left.withColumnsRenamed(lren)
    r2 = right.withColumnsRenamed(rren)
    lk = lren.get(left_on, left_on)
    rk = rren.get(right_on, right_on)
    return l2.join(r2, l2[lk].eqNullSafe(r2[rk]), how)


def decode_lookups(
    df: DataFrame, codes: DataFrame, kinds: Sequence[str], id_col: str = "{kind}typeid", desc_col: str = "{kind}desc"
) -> DataFrame:
    """Add a description column for every lookup kind.

    ``codes`` holds (kind, type_id, description); its size is the number of
    codes, not rows. Each kind is a left join on its id, so a null or unknown
    id gives null. Spark broadcasts a lookup when its measured size is under
    the broadcast threshold and falls back to a shuffle join above it.
    """
    out = df
    for kind in kinds:
        lookup = (
            codes.where(F.col("kind") == kind)
            .select(F.col("type_id").cast("double").alias(f"_id_{kind}"), F.col("description").alias(desc_col.format(kind=kind)))
            .dropDuplicates([f"_id_{kind}"])
        )
        out = out.join(lookup, out[id_col.format(kind=kind)] == lookup[f"_id_{kind}"], "left").drop(f"_id_{kind}")
    return out
