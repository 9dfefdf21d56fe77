"""Session settings that bound what a task holds."""

from __future__ import annotations

from tidepool.session import prepare


def test_small_shuffle_partitions_are_joined_up_to_16_mb_only(spark):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.unset(size)
    assert prepare(spark).conf.get(size) == "16m"


def test_files_are_read_in_pieces_of_up_to_16_mb(spark):
    size = "spark.sql.files.maxPartitionBytes"
    spark.conf.unset(size)
    assert prepare(spark).conf.get(size) == "16m"
