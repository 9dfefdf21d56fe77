"""Dealing large tables to as many tasks as their rows need."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that a task takes at a time, on average.
PER_TASK = 500_000


def spread(df: DataFrame, *keys: str, beside: DataFrame | None = None, ordered: bool = False, per_task: int | None = None):
    """``df`` dealt by ``keys``, if it has too many rows for the usual shuffle.

    A shuffle has ``spark.sql.shuffle.partitions`` tasks whatever the table's
    size, so what each one sorts or aggregates grows with the table. Where that
    is more than ``per_task`` rows, they are dealt to more tasks; ``ordered``
    deals ranges of the keys, for a sort. A table ``beside`` it, which it is
    then joined to, is dealt alike, and both are returned: Spark would else
    shuffle to as few tasks as that one has. Beside another table ``df`` is dealt
    whatever its size: Spark may send the other one to every task that reads
    files, and an aggregation after the join would then start there, where a
    task has more rows the larger the files are. The rows of ``df`` are counted
    first, so it should come straight from files, where that reads no column."""
    tasks = -(-df.count() // (per_task or PER_TASK))
    tables = [df] if beside is None else [df, beside]
    if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        tables = [t.repartitionByRange(tasks, *keys) if ordered else t.repartition(tasks, *keys) for t in tables]
    elif beside is not None:
        tables[0] = df.repartition(*keys)
    return tables[0] if beside is None else tuple(tables)
