"""The nearest places on a sphere, found through cells that are split step by step.

The unit sphere lies in a cube, and the cube is cut into equal cells. How far
two cells are apart at least and at most follows from their numbers alone, so
date line and poles need no care. A search starts with few large cells. In each
step a cell of homes keeps the cells of sales that may hold one of its nearest
sales, and both are cut into smaller cells. In the end each place is compared
with the sales of a few cells, whatever the size of the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.topk import top_k_per_group
from tidepool.sources import store

EARTH_METRES = 6_371_000
#: Halvings of the cube in each step; the smallest cells are 12 m wide.
LEVELS = range(4, 21, 2)
#: Cells are split until none holds sales of more places than this.
CELL_PLACES = 4

PLACE = ["latitude", "longitude"]
AXES = ["x", "y", "z"]


def metres_between(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of two places given in degrees (haversine formula)."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_METRES * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def with_cells(places: DataFrame) -> DataFrame:
    """Append the numbers of each place's smallest cell."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    sides = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    cells = 1 << LEVELS[-1]
    return places.withColumns(
        {axis: F.least(F.floor((side + 1) * (cells / 2)), F.lit(cells - 1)) for axis, side in zip(AXES, sides, strict=True)}
    )


def cell_at(level: int, axis: str) -> Column:
    return F.shiftright(axis, LEVELS[-1] - level)


def cell_number(level: int) -> Column:
    """One number for a place's cell, a third of the size of its three."""
    x, y, z = (cell_at(level, a) for a in AXES)
    return F.shiftleft(x, 2 * LEVELS[-1]) + F.shiftleft(y, LEVELS[-1]) + z


def sides_of(cell: str) -> list[Column]:
    """The three numbers that :func:`cell_number` has put into one."""
    last = F.lit((1 << LEVELS[-1]) - 1)
    return [F.shiftright(cell, n * LEVELS[-1]).bitwiseAND(last) for n in (2, 1, 0)]


def first_sales(sales: DataFrame, k: int) -> DataFrame:
    """Of each place, all sales that can be among the first ``k`` of other parcels.

    They belong to the first ``k + 1`` parcels there: without any one parcel,
    the others still have ``k`` sales that come before those left out."""
    parcels = sales.groupBy(*PLACE, "parcelid").agg(F.min(F.struct("id", "value")).alias("first"))
    parcels = top_k_per_group(parcels, PLACE, [F.col("first"), F.col("parcelid")], k + 1, "parcelid")
    kept = sales.join(parcels, [*PLACE, "parcelid"], "left_semi")
    return top_k_per_group(kept, [*PLACE, "parcelid"], [F.col("id"), F.col("value")], k, "value").drop("pos")


def smallest_level(sales: DataFrame) -> int:
    """The first level at which no cell holds sales of too many places."""
    cells = F.explode(F.array(*[F.struct(F.lit(n).alias("level"), *[cell_at(n, a).alias(a) for a in AXES]) for n in LEVELS]))
    held = sales.select(*PLACE, *AXES).distinct().select(cells.alias("cell")).groupBy("cell").count()
    most = held.groupBy("cell.level").agg(F.max("count").alias("most")).where(F.col("most") <= CELL_PLACES)
    return most.agg(F.min("level")).first()[0] or LEVELS[-1]


def near_cells(homes: DataFrame, sales: DataFrame, level: int, k: int) -> DataFrame:
    """Cells of homes (home_cell) with the cells that hold their nearest sales (sale_cell).

    ``n`` of ``sales`` is the number of parcels to count in a cell. A cell is
    left out if it is farther away than cells with ``k + 1`` parcels reach, so
    at least ``k`` sales of other parcels are nearer for any home."""
    pairs, above = None, 0
    for now in [n for n in LEVELS if n <= level]:
        own = homes.select(cell_number(now).alias("home_cell"), cell_number(above).alias("above_home")).distinct()
        other = sales.groupBy(cell_number(now).alias("sale_cell"), cell_number(above).alias("above_sale")).agg(F.sum("n").alias("n"))
        if pairs is None:  # one cell holds everything
            pairs = own.select("above_home", F.col("above_home").alias("above_sale")).distinct()
        found = pairs.join(own, "above_home").join(other, "above_sale").select("home_cell", "sale_cell", "n")
        # Distances follow from the cells, so they are worked out after the shuffle.
        found = found.repartition("home_cell")
        gaps = [F.abs(h - s) for h, s in zip(sides_of("home_cell"), sides_of("sale_cell"), strict=True)]
        least = sum((F.greatest(gap - 1, F.lit(0)) * F.greatest(gap - 1, F.lit(0)) for gap in gaps), F.lit(0))
        most = sum(((gap + 1) * (gap + 1) for gap in gaps), F.lit(0))
        found = found.withColumns({"least": least, "most": most})
        found = found.withColumn("within", F.expr("sum(n) over (partition by home_cell order by most)"))
        reach = F.expr(f"min(if(within > {k}, most, null)) over (partition by home_cell)")
        found = found.withColumn("reach", reach).where("reach is null or least <= reach")
        pairs = found.select(F.col("home_cell").alias("above_home"), F.col("sale_cell").alias("above_sale"))
        above = now
    return pairs.toDF("home_cell", "sale_cell")


def sales_around(pairs: DataFrame, sold: DataFrame, level: int) -> DataFrame:
    """One row per cell of homes, with the sales of all cells that it is paired with.

    All homes in a cell use the same row, so sales are shuffled once per cell."""
    own = F.collect_list(F.struct(*PLACE, "id", "value", "parcelid")).alias("sold")
    return pairs.join(sold.groupBy(cell_number(level).alias("sale_cell")).agg(own), "sale_cell").groupBy("home_cell").agg(
        F.flatten(F.collect_list("sold")).alias("sold")
    )


def nearest_sales(homes: DataFrame, sales: DataFrame, table: str, k: int = 5) -> DataFrame:
    """The ``k`` nearest sales of other parcels for every home.

    ``homes`` has ``id``, ``parcelid``, ``latitude`` and ``longitude`` in degrees,
    ``sales`` also ``value``; none of them may be null. Returns the id and parcel
    of each home with ``nearest``, an array of distance in ``metres``, ``id``,
    ``value`` and ``parcelid``. Equal distances go by smaller id, then smaller
    value. With fewer than ``k`` such sales the array has them all; without any
    it is empty. Places with their cells are saved below ``table``.

    Homes at one place share one search, so a place with many homes or many
    sales costs no more than others."""
    spark = homes.sparkSession
    keep = lambda df, name: spark.read.parquet(store.write_version(df, f"{table}/{name}"))
    places = keep(with_cells(homes.select(*PLACE).distinct()), "places")
    sold = keep(with_cells(first_sales(sales, k)), "sales")
    # Each parcel counts once, at the place of its first sale.
    once = sales.groupBy("parcelid").agg(F.min(F.struct("id", "value", *PLACE)).alias("first")).select("first.*")
    counted = with_cells(once.select(*PLACE)).select(*AXES, F.lit(1).alias("n"))
    cells = keep(sold.select(*AXES, F.lit(0).alias("n")).union(counted).groupBy(*AXES).agg(F.sum("n").alias("n")), "cells")

    level = smallest_level(sold)
    pairs = keep(near_cells(places, cells, level, k), "pairs")
    compared = places.withColumn("home_cell", cell_number(level)).join(sales_around(pairs, sold, level), "home_cell")

    def with_distance(sale: Column) -> Column:
        metres = metres_between(F.col("latitude"), F.col("longitude"), sale["latitude"], sale["longitude"])
        return F.struct(metres.alias("metres"), *[sale[c].alias(c) for c in ("id", "value", "parcelid")])

    near = compared.select(*PLACE, F.sort_array(F.transform("sold", with_distance)).alias("near"))
    # No home needs sales beyond the first one of the k + 1st parcel.
    last = f"array_position(near.parcelid, try_element_at(array_distinct(near.parcelid), {k + 1}))"
    near = keep(near.withColumn("near", F.expr(f"slice(near, 1, coalesce({last}, size(near)))")), "nearest")

    nearest = F.expr(f"slice(filter(near, s -> s.parcelid != home.parcelid), 1, {k})")
    none = F.expr("filter(near, s -> false)")
    joined = homes.alias("home").join(near, PLACE, "left")
    return joined.select("home.id", "home.parcelid", F.coalesce(nearest, none, F.array()).alias("nearest"))
