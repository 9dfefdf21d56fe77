"""Filters of the property extract reach the Parquet scans."""

from __future__ import annotations

from tidepool.plans import property


def test_extract_filters_at_the_scans(spark, odd):
    extract = property.extract(*property.property_inputs(spark, odd))
    scans = [line for line in extract._jdf.queryExecution().toString().splitlines() if "PushedFilters" in line]
    records = next(line for line in scans if "latitude" in line)
    assert "IsNotNull(latitude)" in records and "IsNotNull(longitude)" in records
    assert any("GreaterThanOrEqual(transactiondate,2017)" in line for line in scans)
