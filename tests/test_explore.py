"""Exploration tables against their reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tidepool.plans import explore


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_crosstab_matches_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(explore.crosstab_job(spark, path), explore.CROSSTAB_SQL, path)
