"""Check column pruning and shuffle counts in the physical plans of the core queries."""

import re
from pathlib import Path

import pytest

from tests.support import physical_plan
from tillstream.plans.catalog import get_all_plans


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        ("tumbling_window_counts", {"event_ts"}, 1),
        ("ttl_running_stats", {"record_id", "received_at", "user_id", "amount"}, 1),
        # Two of the three shuffles move only per-slice aggregates.
        ("lateness_classes", {"record_id", "received_at", "event_ts"}, 3),
        ("activity_decode", {"partition_no", "msg_offset", "msg_value"}, 0),
    ],
)
def test_column_pruning_and_shuffle_count(spark, shop_dir, name, columns, shuffles):
    plan = physical_plan(get_all_plans()[name](spark, shop_dir))
    assert (
        set(
            re.findall(
                r"(\w+):", ",".join(re.findall("ReadSchema: struct<(.*)>", plan))
            )
        )
        == columns
    )
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles


def test_every_plan_is_documented():
    documented = re.findall(
        r"^\| `(\w+)` \|",
        (Path(__file__).parents[1] / "docs" / "plans.md").read_text(),
        re.MULTILINE,
    )
    assert set(get_all_plans()) <= set(documented)
