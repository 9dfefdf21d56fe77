"""Landing CSV files from URLs."""

from __future__ import annotations

import pytest

from tidepool.plans.power import POWER_SCHEMA, power_url_load
from tidepool.session import job_dir
from tidepool.sources import store

HEADER = "area,date,consumption,wind,solar,wind_solar\n"


def test_files_are_saved_then_loaded_once(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER + '"a, ""b""\nc",2006-01-01 ,1.5,,2,\n')
    (tmp_path / "b.csv").write_text("date,area,consumption,wind,solar,wind_solar\n,\"\",0.1,0.2,0.3,0.4\n")
    urls = [(tmp_path / name).as_uri() for name in ("a.csv", "b.csv", "a.csv")]
    table = f"{job_dir(spark, 'test_csv_urls')}/power"
    wanted = [("", None, 0.1, 0.2, 0.3, 0.4), ('a, "b"\nc', "2006-01-01 ", 1.5, None, 2.0, None)]
    for _ in range(2):
        got = power_url_load(spark, urls, table)
        assert sorted(map(tuple, got.collect())) == wanted
        assert [f.dataType for f in got.schema] == [f.dataType for f in POWER_SCHEMA]
    (tmp_path / "a.csv").write_text("gone")
    assert sorted(map(tuple, got.collect())) == wanted  # the copies are read, not the URLs


def test_an_unreadable_url_is_named(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER)
    absent = (tmp_path / "absent.csv").as_uri()
    table = f"{job_dir(spark, 'test_csv_urls')}/broken"
    with pytest.raises(OSError, match=absent):
        power_url_load(spark, [(tmp_path / "a.csv").as_uri(), absent], table)
    assert store.latest_version(spark, table) is None
