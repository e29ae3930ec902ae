"""Test that the demand forecast uses each category's full history, starting at its first sale."""

from datetime import date, datetime, timedelta

import pytest

from starworks.models.forecast import forecast_demand
from tests.helpers import make_df

CUTOFF = date(2024, 7, 1)


def test_forecast_preserves_constant_demand_and_uses_full_history(spark):
    def make_constant_history(n_weeks):
        return [(weeks_ago, 100) for weeks_ago in range(1, n_weeks + 1)]

    histories = {
        f"{n_weeks} weeks": make_constant_history(n_weeks)
        for n_weeks in (1, 13, 104, 220)
    }
    histories |= {
        "stray date": [*make_constant_history(104), (2840, 1)],
        "old peak": [*make_constant_history(220), (200, 5000)],
    }
    sales = [
        (product_id, datetime(2024, 7, 1) - timedelta(weeks=weeks_ago), units)
        for product_id, history in enumerate(histories.values())
        for weeks_ago, units in history
    ]
    order_lines_df = make_df(
        spark, "product_id long, order_date timestamp_ntz, quantity int", sales
    )
    products_df = make_df(
        spark, "product_id long, category string", enumerate(histories)
    )
    forecast_rows = forecast_demand(order_lines_df, products_df, CUTOFF).collect()
    for category in histories:
        forecast = [
            row.forecast_units for row in forecast_rows if row.category == category
        ]
        assert (forecast == pytest.approx([100] * 26, rel=0.01)) == (
            category != "old peak"
        )
