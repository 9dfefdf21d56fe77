"""Calendar resampling: aggregate by day, week, month or year, with empty periods.

Periods are labelled the way calendar resampling conventionally labels them:
a day by its date, a week (Monday to Sunday) by its Sunday, a month by its last
day and a year by 31 December. With
``dense=True`` every period between a series' first and last period gets a
row; sums and counts of an empty period are 0 and other aggregates are null.

The plan is one hash aggregation (partial aggregation runs before the shuffle,
so a hot key is combined map-side) followed by one window over the aggregated
rows that emits each row's trailing empty periods with ``sequence``. The extra
rows grow with the time span of a series, never with its row count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidepool.functions.dates import month_end, year_end

PERIOD = "period"


def period_label(ts: Column, freq: str) -> Column:
    """Date label of the period holding ``ts`` for freq 'D', 'W', 'M' or 'Y'."""
    if freq == "D":
        return F.to_date(ts)
    if freq == "W":
        return _label_of_start(F.trunc(ts, "WEEK"), freq)
    if freq == "M":
        return month_end(ts)
    if freq == "Y":
        return year_end(ts)
    raise ValueError(f"unknown frequency {freq!r}; use 'D', 'W', 'M' or 'Y'")


def _step(freq: str) -> Column:
    return F.expr({"D": "INTERVAL 1 DAY", "W": "INTERVAL 7 DAY", "M": "INTERVAL 1 MONTH", "Y": "INTERVAL 1 YEAR"}[freq])


def _period_start(label: Column, freq: str) -> Column:
    """First day of the period a label names (labels are days, Sundays, month
    ends or year ends)."""
    if freq == "D":
        return label
    return F.trunc(label, {"W": "WEEK", "M": "MM", "Y": "YYYY"}[freq])


def _label_of_start(start: Column, freq: str) -> Column:
    if freq == "D":
        return start
    if freq == "W":
        return F.date_add(start, 6)
    if freq == "M":
        return F.last_day(start)
    return F.make_date(F.year(start), F.lit(12), F.lit(31))


def resample(
    df: DataFrame,
    ts: str | Column,
    freq: str,
    aggs: Mapping[str, Column],
    by: Sequence[str] = (),
    dense: bool = True,
    zero_fill: Sequence[str] = (),
    period: str = PERIOD,
) -> DataFrame:
    """Aggregate ``df`` per series ``by`` and calendar period of ``ts``.

    ``aggs`` maps output names to aggregate expressions; names listed in
    ``zero_fill`` (sums and counts) become 0 in periods without rows.
    Rows whose timestamp is null are left out.
    """
    ts_col = F.col(ts) if isinstance(ts, str) else ts
    labelled = df.withColumn(period, period_label(ts_col, freq)).where(
        F.col(period).isNotNull()
    )
    agg_exprs = [expr.alias(name) for name, expr in aggs.items()]
    if not dense:
        return labelled.groupBy(*by, period).agg(*agg_exprs)
    # Gaps are filled from the aggregated rows alone: each row also emits the
    # empty periods up to the next non-empty period of its series, found with
    # ``lead`` over the series. The input is read once, and the window shuffles
    # only aggregated rows, at most one per series and period.
    values = labelled.groupBy(*by, period).agg(*agg_exprs)
    values = values.withColumn(
        "_next", F.lead(F.col(period)).over(Window.partitionBy(*by).orderBy(period))
    )
    nxt = F.col("_next")
    start = _period_start(F.col(period), freq)
    stop = F.when(nxt.isNull(), start).otherwise(
        _period_start(nxt, freq) - _step(freq)
    )
    filled = values.select(
        "*", F.posexplode(F.sequence(start, stop, _step(freq))).alias("_gap", "_p")
    )
    out = filled.select(
        *by,
        _label_of_start(F.col("_p"), freq).alias(period),
        *[
            F.when(F.col("_gap") == 0, F.col(c)).otherwise(
                F.lit(0 if c in zero_fill else None).cast(values.schema[c].dataType)
            ).alias(c)
            for c in aggs.keys()
        ],
    )
    if zero_fill:
        out = out.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(out.schema[c].dataType)) for c in zero_fill})
    return out.select(*by, period, *aggs.keys())
