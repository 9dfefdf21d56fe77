"""Missing-data operators: fills, dropping sparse columns and rows.

Dropping sparse columns makes the output schema depend on the data, so those
operators run one aggregation (an action) to count non-null values per
column, then return a lazy plan that selects the survivors.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_all(df: DataFrame, value) -> DataFrame:
    """One constant for every missing value of the columns of its type."""
    return df.fillna(value)


def fill_by_column(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """A constant per column; every named column must exist."""
    missing = [c for c in values if c not in df.columns]
    if missing:
        raise KeyError(f"cannot fill absent columns: {', '.join(missing)}")
    return df.fillna(dict(values))


def drop_null_rows(df: DataFrame) -> DataFrame:
    return df.dropna(how="any")


def non_null_counts(df: DataFrame, columns: Sequence[str]) -> tuple[int, dict[str, int]]:
    """Row count and non-null (and non-NaN) count per column, in one pass."""
    def present(c):
        col = F.col(c)
        dtype = df.schema[c].dataType.simpleString()
        ok = col.isNotNull()
        if dtype in ("double", "float"):
            ok = ok & ~F.isnan(col)
        return F.count_if(ok)

    row = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[present(c).alias(f"c{i}") for i, c in enumerate(columns)],
    ).first()
    return int(row["_rows"]), {c: int(row[f"c{i}"]) for i, c in enumerate(columns)}


def handle_missing_values(
    df: DataFrame, prop_required_column: float = 0.5, prop_required_row: float = 0.70
) -> DataFrame:
    """Keep columns with at least round(p * rows) non-nulls, then rows with at
    least round(p * remaining columns) non-nulls; round is half to even."""
    rows, counts = non_null_counts(df, df.columns)
    col_min = round(prop_required_column * rows)
    keep = [c for c in df.columns if counts[c] >= col_min]
    row_min = round(prop_required_row * len(keep))
    return df.select(*keep).dropna(thresh=row_min) if row_min > 0 else df.select(*keep)


def drop_based_on_pct(
    df: DataFrame, pc: float = 0.6, pr: float = 0.7, label: str | None = "parcelid"
) -> DataFrame:
    """Drop columns with fewer than (1 - pc) * rows non-nulls, then rows with
    fewer than (1 - pr) * c non-nulls among the c remaining columns.

    Thresholds are plain float arithmetic, never rounded: (1 - 0.7) * 10 is a
    little over 3, so a row with 3 of 10 values is dropped. ``label`` is a row
    label that is never dropped and never counted.
    """
    counted = [c for c in df.columns if c != label]
    rows, counts = non_null_counts(df, counted)
    col_min = (1 - pc) * rows
    keep = [c for c in counted if counts[c] >= col_min]
    row_min = math.ceil((1 - pr) * len(keep))
    order = [c for c in df.columns if c == label or c in keep]
    out = df.select(*order)
    if row_min > 0:
        out = out.dropna(thresh=row_min, subset=keep)
    return out
