"""Every plan runs without error on empty input tables."""

import pytest

from tillstream.plans.catalog import get_all_plans

# These reports return one row per step, column or setting even when the input is empty.
FIXED_ROW_COUNTS = {
    "purchase_funnel": 4,
    "threshold_limit_sweep": 6,
    "invoice_table_profile": 8,
    "lateness_setting_sweep": 20,
}


@pytest.mark.parametrize("name", get_all_plans())
def test_plan_runs_on_empty_tables(spark, empty_dir, name):
    assert len(
        get_all_plans()[name](spark, empty_dir).collect()
    ) == FIXED_ROW_COUNTS.get(name, 0)
