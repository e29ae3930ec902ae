"""Weekly demand forecasts per category, using a linear trend and yearly Fourier seasonality.

Order lines are aggregated by week first, so the date range bounds the data fitted in one task. Each
category is fitted by weighted least squares from its first sale, with older weeks downweighted.
"""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, floor, lit

from starworks.plans.star import filter_valid_dates, with_category
from starworks.session import ship_library

_WEEKS_PER_YEAR = 365.2425 / 7
# After a year without sales, treat a category as discontinued rather than as having zero demand.
_IDLE_WEEKS = 52
# Ridge penalty: the weeks of data at which a trend or seasonal coefficient is shrunk by half.
_DAMPING = 1.0


def forecast_demand(
    lines: DataFrame,
    products: DataFrame,
    cutoff: date,
    horizon_weeks: int = 26,
    half_life_weeks: float = 156,
    fourier_order: int = 3,
) -> DataFrame:
    """Forecast units for ``horizon_weeks`` from ``cutoff`` for each category with prior sales.

    Sample weights halve every ``half_life_weeks``. Seasonality is fitted only for categories with
    a year of history. ``actual_units`` holds the observed sales for evaluation and does not affect
    the forecast.
    """
    sales = with_category(
        filter_valid_dates(lines).filter(col("quantity") > 0), products
    )
    week_offset = floor(datediff("day", lit(cutoff)) / 7)
    weekly_sales = (
        sales.filter(col("category").isNotNull() & (week_offset < horizon_weeks))
        .groupBy("category", week_offset.alias("week"))
        .agg(F.sum("quantity").alias("units"))
    )

    def forecast_category(table: pa.Table) -> pa.Table:
        units_by_week = dict(
            zip(table["week"].to_pylist(), table["units"].to_pylist(), strict=True)
        )
        future_weeks = np.arange(
            horizon_weeks if min(units_by_week) < 0 else 0, dtype=np.int32
        )
        columns = {
            "category": pa.repeat(table["category"][0], len(future_weeks)),
            "ahead": future_weeks,
            "actual_units": pa.array(
                [units_by_week.get(week, 0) for week in future_weeks], pa.int64()
            ),
            "forecast_units": _fit_and_extrapolate(
                units_by_week, future_weeks, half_life_weeks, fourier_order
            ),
        }
        return pa.table(columns)

    ship_library(lines.sparkSession)
    output_schema = (
        "category string, ahead int, actual_units long, forecast_units double"
    )
    week_start = date_add(lit(cutoff), col("ahead") * 7).alias("week_start")
    forecasts = weekly_sales.groupBy("category").applyInArrow(
        forecast_category, output_schema
    )
    return forecasts.select("category", week_start, "actual_units", "forecast_units")


def _fit_and_extrapolate(
    units_by_week: dict[int, int],
    future_weeks: np.ndarray,
    half_life: float,
    fourier_order: int,
) -> np.ndarray:
    """Fit on the weeks before the cutoff (negative offsets) and predict ``future_weeks``."""
    active_weeks = {
        week
        for start in units_by_week
        for week in range(start, min(start + _IDLE_WEEKS, 0))
    }
    if not active_weeks:
        return np.zeros(len(future_weeks))
    train_weeks = np.array(sorted(active_weeks))
    weights = 0.5 ** ((train_weeks[-1] - train_weeks) / half_life)
    mean_week = np.average(train_weeks, weights=weights)
    frequencies = np.arange(
        1, fourier_order + 1 if len(train_weeks) > _WEEKS_PER_YEAR else 1
    )

    def build_design_matrix(weeks: np.ndarray) -> np.ndarray:
        years = (weeks - mean_week) / _WEEKS_PER_YEAR
        angles = 2 * np.pi * np.outer(years, frequencies)
        return np.column_stack(
            [np.ones_like(years), years, np.sin(angles), np.cos(angles)]
        )

    weighted_design = build_design_matrix(train_weeks).T * weights
    penalty = np.diag([0] + [_DAMPING] * (len(weighted_design) - 1))
    units = np.array([units_by_week.get(week, 0) for week in train_weeks], float)
    coefs = np.linalg.solve(
        weighted_design @ build_design_matrix(train_weeks) + penalty,
        weighted_design @ units,
    )
    return np.maximum(build_design_matrix(future_weeks) @ coefs, 0) * (
        train_weeks[-1] == -1
    )
