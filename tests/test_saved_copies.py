"""Saved copies belong to one input folder; odd inputs of profiles, feeds and grids."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tidepool.operators.hypothesis import chi2_test
from tidepool.operators.profile import missing_zero_values_table, nulls_by_col
from tidepool.plans import property as homes
from tidepool.plans import retail
from tidepool.sources.feed import parse_fetches
from tidepool.sources.tables import load


def test_caches_serve_the_folder_that_was_asked_for(spark, data_root):
    for name in ("odd", "sf0.001"):
        folder = os.path.join(data_root, name)
        assert retail.retail_cache_job(spark, folder).count() == retail.retail_combined_job(spark, folder).count()
        fresh = homes.property_extract_job(spark, folder).count()
        assert homes.property_cache_job(spark, folder).count() == fresh
        assert homes.property_cache_job(spark, folder, refresh=True).count() == fresh


def test_profiles_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "a long, b string")
    assert [r.percent_rows_missing for r in nulls_by_col(empty).collect()] == [None, None]
    assert missing_zero_values_table(empty).count() == 2


def test_text_after_a_json_object_makes_a_fetch_unusable(spark, data_root):
    feed = load(spark, os.path.join(data_root, "sf0.001"), "feed_pages").where("entity = 'sales'")
    usable = parse_fetches(feed, "sales").where("usable").count()
    assert usable > 0
    for ending in (" x", "{}", ",{}"):
        changed = feed.withColumn("body", F.concat("body", F.lit(ending)))
        assert parse_fetches(changed, "sales").where("usable").count() == 0
    spaced = feed.withColumn("body", F.concat("body", F.lit(" \n")))
    assert parse_fetches(spaced, "sales").where("usable").count() == usable


def test_chi_square_of_many_levels(spark):
    pairs = spark.range(600).selectExpr("id % 300 as a", "id % 200 as b")
    result, cells = chi2_test(pairs, "a", "b")
    assert cells.count() == 300 * 200
    row = result.first()
    # All 600 pairs differ, so each expected count is 2 * 3 / 600.
    expected = 600 / 0.01 - 600
    assert abs(row.chi2 - expected) < 1e-6 * expected and row.dof == 299 * 199
