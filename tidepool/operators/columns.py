"""Column-level operators: checked drops, renames, casts and selection by type."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def remove_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns; an unknown name is an error (Spark's ``drop`` ignores it)."""
    names = list(names)
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise KeyError(f"cannot drop absent columns: {', '.join(missing)}")
    return df.drop(*names)


def require_columns(df: DataFrame, names: Iterable[str], step: str) -> None:
    """Fail with the names a later step needs but the table no longer has."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise KeyError(f"{step} needs columns that were removed: {', '.join(missing)}")


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns; integer casts of doubles truncate toward zero."""
    out = {}
    for name, dtype in types.items():
        c = F.col(name)
        if dtype in ("int", "bigint", "long") and isinstance(
            df.schema[name].dataType, (T.DoubleType, T.FloatType)
        ):
            # The cast truncates toward zero; NaN would raise, so it becomes null.
            c = F.when(~F.isnan(c), c)
        out[name] = c.cast(dtype)
    return df.withColumns(out)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC)


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in skip]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Keep the 'numeric', 'text' or 'other' (non-text) columns."""
    if kind == "numeric":
        return df.select(*numeric_columns(df))
    if kind == "text":
        return df.select(*text_columns(df))
    if kind == "other":
        text = set(text_columns(df))
        return df.select(*[c for c in df.columns if c not in text])
    raise ValueError(kind)


def type_name(dtype: T.DataType) -> str:
    """SQL type name as Spark prints it: bigint, int, double, string, ..."""
    return dtype.simpleString()


def safe_divide(a: Column, b: Column) -> Column:
    """a / b, null when b is 0 or either side is null (never an error)."""
    return F.try_divide(a, b)
