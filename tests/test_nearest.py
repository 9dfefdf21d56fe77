"""Nearest sales, against a comparison of every home with every sale. Places are made up, but for the last test."""

from __future__ import annotations

import numpy as np
import pytest

from tidepool.operators.nearest import EARTH_METRES, cell_number, nearest_sales, sales_around, with_cells
from tidepool.plans import property
from tidepool.sources.tables import load

COLUMNS = "id long, parcelid long, latitude double, longitude double"


def all_compared(homes, sales, k=5):
    """Ids and distances of each home's nearest sales; rows are id, parcel, latitude, longitude and value."""
    sales = sorted(sales, key=lambda s: (s[0], s[4]))
    ids, parcels = np.array([s[:2] for s in sales], dtype=np.int64).reshape(-1, 2).T
    lat, lon = np.radians(np.array([s[2:4] for s in sales], dtype=float).reshape(-1, 2).T)
    out = {}
    for home, parcel, y, x in homes:
        y, x = np.radians(y), np.radians(x)
        h = np.sin((lat - y) / 2) ** 2 + np.cos(lat) * np.cos(y) * np.sin((lon - x) / 2) ** 2
        metres = np.where(parcels == parcel, np.inf, 2 * EARTH_METRES * np.arcsin(np.minimum(1, np.sqrt(h))))
        first = [i for i in np.argsort(metres, kind="stable")[:k] if metres[i] < np.inf]
        out[home] = (ids[first].tolist(), metres[first].tolist())
    return out


def check(found, wanted):
    rows = {r.id: r.nearest for r in found.collect()}
    assert rows.keys() == wanted.keys()
    for home, (ids, metres) in wanted.items():
        assert [s.id for s in rows[home]] == ids, home
        assert [s.metres for s in rows[home]] == pytest.approx(metres, abs=1e-3)


def test_around_the_globe(spark, tmp_path):
    rng = np.random.default_rng(3)
    town = lambda n, y, x, width: np.column_stack([y + rng.normal(0, width, n), x + rng.normal(0, width, n)])
    wide = np.column_stack([np.degrees(np.arcsin(rng.uniform(-1, 1, 300))), rng.uniform(-180, 180, 300)])
    line = np.column_stack([rng.uniform(-1, 1, 60), np.where(rng.random(60) < 0.5, 179.9, -179.9) + rng.uniform(-0.1, 0.1, 60)])
    poles = np.column_stack([np.where(rng.random(60) < 0.5, 89.9, -89.9), rng.uniform(-180, 180, 60)])
    places = np.concatenate([wide, line, poles, town(400, 34, -118, 0.05), town(300, 34.01, -118, 0.0005)]).tolist()
    homes = [(i, i // 2 if i < 40 else i, *p) for i, p in enumerate(places)]
    sales = [(*home, 0.1) for home in homes if home[0] % 3 == 0]
    found = nearest_sales(spark.createDataFrame(homes, COLUMNS), spark.createDataFrame(sales, COLUMNS + ", value double"), str(tmp_path))
    check(found, all_compared(homes, sales))


def test_one_place_with_many_sales(spark, tmp_path):
    homes = [(i, i // 3, 34.0, -118.0) for i in range(300)] + [(300, 300, 34.1, -118.0), (301, 0, -90.0, 0.0)]
    sales = [(*home, value) for home in homes[:150] for value in (0.5, -0.5, 0.1)]
    sales += [(1, 0, 34.0, -118.0, n / 10) for n in range(10, 30)]  # one home sold many times
    found = nearest_sales(spark.createDataFrame(homes, COLUMNS), spark.createDataFrame(sales, COLUMNS + ", value double"), str(tmp_path))
    check(found, all_compared(homes, sales))


@pytest.mark.parametrize("n_sales", [0, 1, 3])
def test_few_sales(spark, tmp_path, n_sales):
    homes = [(i, i, float(i), 2.0 * i) for i in range(10)]
    sales = [(*home, 0.5) for home in homes[:n_sales]]
    found = nearest_sales(spark.createDataFrame(homes, COLUMNS), spark.createDataFrame(sales, COLUMNS + ", value double"), str(tmp_path))
    check(found, all_compared(homes, sales))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_every_property_of_the_roll(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = {r.id: r for r in property.property_nearest_sales_job(spark, folder).collect()}
    placed = lambda df, *more: [
        (r.id, r.parcelid, r.latitude / 1e6, r.longitude / 1e6, *[r[c] for c in more])
        for r in df.select("id", "parcelid", "latitude", "longitude", *more).collect()
        if r.latitude is not None and r.longitude is not None and abs(r.latitude) <= 90e6 and abs(r.longitude) <= 180e6
    ]
    homes = placed(load(spark, folder, "property_records"))
    sales = placed(property.extract_from(spark, folder).where("logerror is not null"), "logerror")
    assert rows.keys() == {h[0] for h in homes}
    errors = {}
    for sale in sales:
        errors.setdefault(sale[0], []).append(sale[4])
    for home, (ids, metres) in all_compared(homes[::7], sales).items():
        assert rows[home].sale_ids == ids
        assert rows[home].farthest_m == (pytest.approx(metres[-1], abs=1e-3) if metres else None)
        if all(len(errors[i]) == 1 for i in ids) and ids:
            assert rows[home].mean_logerror == pytest.approx(sum(errors[i][0] for i in ids) / len(ids))


def test_homes_of_a_cell_share_its_sales(spark):
    sales = [(i, i, 34.0 + i / 1e7, -118.0, 0.1) for i in range(6)]
    sold = with_cells(spark.createDataFrame(sales, COLUMNS + ", value double"))
    pairs = sold.select(cell_number(4).alias("home_cell"), cell_number(4).alias("sale_cell")).distinct()
    around = sales_around(pairs, sold, 4).collect()
    assert [sorted(s.id for s in row.sold) for row in around] == [[0, 1, 2, 3, 4, 5]]
