"""Property extract, cleaning, features, split and profiles against their
reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tidepool.plans import profiling, property

ORACLES = [
    (property.property_extract_job, property.PROPERTY_EXTRACT_SQL),
    (property.logerror_quartiles_job, property.LOGERROR_QUARTILES_SQL),
    (property.property_clean_basic_job, property.PROPERTY_CLEAN_BASIC_SQL),
    (property.property_features_job, property.PROPERTY_FEATURES_SQL),
    (property.property_split_job, property.PROPERTY_SPLIT_SQL),
    (property.drop_based_on_pct_job, property.DROP_BASED_ON_PCT_SQL),
    (property.property_min_max_job, property.PROPERTY_MIN_MAX_SCALE_SQL),
    (profiling.nulls_by_col_job, profiling.NULLS_BY_COL_SQL),
    (profiling.cols_missing_job, profiling.COLS_MISSING_SQL),
    (profiling.missing_zero_values_job, profiling.MISSING_ZERO_VALUES_TABLE_SQL),
    (profiling.count_values_job, profiling.COUNT_VALUES_SQL),
    (profiling.iqr_bounds_job, profiling.IQR_BOUNDS_SQL),
    (profiling.table_profile_job, profiling.TABLE_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), sql, path)
