"""The numeric model matrix on rows built here."""

from __future__ import annotations

from tidepool.plans.property import model_matrix

SCHEMA = "parcelid long, size double, county string, rooms int, taxvaluedollarcnt double, transactiondate string, split string"
ROWS = [
    (1, 10.0, "b", 1, 5.0, "2017-01-01", "train"),
    (2, 30.0, "B ", 3, 6.0, "2017-01-02", "train"),
    (2, 30.0, "B ", 3, 6.0, "2017-01-02", "train"),
    (3, None, None, 2, None, None, "train"),
    (4, 50.0, "new", None, 7.0, "2017-01-01", "test"),
    (5, 10.0, "b", 1, 8.0, None, "validate"),
]


def test_numbers_are_scaled_and_text_becomes_indicators(spark):
    matrix, names = model_matrix(spark.createDataFrame(ROWS, SCHEMA))
    assert [r.feature for r in names.orderBy("place").collect()] == ["size", "rooms", "county=B ", "county=b"]
    got = sorted(((r.parcelid, r.split, r.target, r.features) for r in matrix.collect()), key=str)
    assert got == [
        (1, "train", 5.0, [0.0, 0.0, 0.0, 1.0]),
        (2, "train", 6.0, [1.0, 1.0, 1.0, 0.0]),
        (2, "train", 6.0, [1.0, 1.0, 1.0, 0.0]),
        (3, "train", None, [None, 0.5, 0.0, 0.0]),
        (4, "test", 7.0, [2.0, None, 0.0, 0.0]),
        (5, "validate", 8.0, [0.0, 0.0, 0.0, 1.0]),
    ]


def test_without_train_rows_there_are_no_indicators(spark):
    matrix, names = model_matrix(spark.createDataFrame(ROWS[4:], SCHEMA))
    assert names.count() == 2
    assert {len(r.features) for r in matrix.collect()} == {2}
