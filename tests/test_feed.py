"""Tests for applying and replaying the feed against an existing log table."""

import re

import pytest
from termlens.feed.summary import daily_summary
from termlens.schemas import FEED, LOGS
from termlens.sources.tables import read_feed, read_logs
from tests.support import get_physical_plan

COMPARED_COLUMNS = ("userid", "num_week", "s_all", "namer_level")
EXISTING_ROWS = [(1, 6, 5, 4), (1, 6, 5, 4), (2, 6, 7, 4), (None, 6, 1, 4)]


@pytest.mark.parametrize("job", [daily_summary])
def test_logs_are_prefiltered_and_shuffled_once(spark, term_dir, spread_out, job):
    logs_df = read_logs(spark, term_dir)
    plan = get_physical_plan(job(logs_df, read_feed(spark, term_dir)))
    userid_attribute = re.search(r"userid#\d+", get_physical_plan(logs_df))[0]
    assert len(re.findall(rf"\) Exchange\nInput.*{userid_attribute}L", plan)) == 1
    assert (
        "BroadcastHashJoin LeftSemi" in plan and "GreaterThanOrEqual(num_week" in plan
    )
