"""Extract-health, approximate-statistics and report jobs."""

from __future__ import annotations

import pytest

from sellscope.plans import extracts
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir"])
def test_quarantine_summary_and_state_share(spark, request, folder_fixture):
    from sellscope.plans import rankings

    folder = request.getfixturevalue(folder_fixture)
    assert_matches_sql(extracts.quarantine_summary(spark, folder), folder, extracts.QUARANTINE_SUMMARY_SQL)
    assert_matches_sql(rankings.outlet_state_share(spark, folder), folder, rankings.OUTLET_STATE_SHARE_SQL)
