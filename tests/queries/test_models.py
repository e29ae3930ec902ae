"""Check that each model scores exactly the expected rows and beats a baseline on held-out data."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from starworks.models.queries import (
    category_demand_forecast,
    customer_segments,
    product_category_model,
    product_recommendations,
    repeat_purchase_model,
)
from starworks.plain_sql import with_star_ctes
from tests.helpers import assert_same_table, run_sql
from tests.odd_feeds import generate_edge_case_feeds, write_feeds
from tests.queries.cases import parametrize_queries

BEFORE_CUTOFF_PREDICATE = "order_day < DATE '2024-07-01'"
SALES_SUBQUERY = """(SELECT * FROM dated_lines JOIN products USING (product_id)
            WHERE quantity > 0 AND category IS NOT NULL)"""


def run_reference_sql(data_dir, statement):
    return run_sql(data_dir, with_star_ctes(statement))


def purchases_by_customer(data_dir, condition):
    statement = f"""SELECT customer_id, list(product_id) AS products FROM dated_lines
                    WHERE customer_id IS NOT NULL AND {condition} GROUP BY customer_id"""
    rows = run_reference_sql(data_dir, statement).to_pylist()
    return {row["customer_id"]: set(row["products"]) for row in rows}


def offers_by_customer(result):
    recommendations = defaultdict(dict)
    for row in result.to_pylist():
        recommendations[row["customer_id"]][row["product_id"]] = row["place"]
    return recommendations


@parametrize_queries([customer_segments])
def test_every_buyer_gets_a_segment(result, data_dir):
    statement = """
        SELECT customer_id, DATE '2025-01-01' - max(order_day) AS recency_days,
               count(DISTINCT order_id) AS order_count, greatest(sum(total_amount), 0) AS spend
        FROM dated_lines WHERE customer_id IS NOT NULL AND year < 2025 GROUP BY customer_id"""
    assert_same_table(result.drop("segment"), run_reference_sql(data_dir, statement))
    assert set(result["segment"].to_pylist()) <= set(range(5))


@parametrize_queries([customer_segments], ["sample_dir"])
def test_segments_have_low_within_cluster_variance(result):
    pdf = result.to_pandas()
    features = np.log1p(pdf[["recency_days", "order_count", "spend"]].astype(float))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(pdf["segment"]).mean().to_numpy()
    squared_distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 5
    assert (squared_distances.argmin(axis=1) == pdf["segment"]).mean() >= 0.95
    assert (
        squared_distances[pdf.index, pdf["segment"]].sum()
        <= 0.3 * (features**2).sum().sum()
    )


@parametrize_queries([repeat_purchase_model])
def test_every_buyer_before_cutoff_gets_a_probability(result, data_dir):
    statement = f"""
        SELECT customer_id, bool_or(NOT {BEFORE_CUTOFF_PREDICATE} AND year = 2024) AS bought FROM dated_lines
        WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING bool_or({BEFORE_CUTOFF_PREDICATE})"""
    assert_same_table(
        result.drop("probability"), run_reference_sql(data_dir, statement)
    )
    assert all(
        0 <= probability <= 1 for probability in result["probability"].to_pylist()
    )


@parametrize_queries([repeat_purchase_model], ["sample_dir"])
def test_probabilities_meet_auc_threshold_and_beat_constant_baseline(result):
    pdf = result.to_pandas()
    labels = pdf["bought"]
    probabilities = pdf["probability"]
    positives = labels.sum()
    negatives = (~labels).sum()
    auc = (probabilities.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )
    assert auc >= 0.85
    assert ((probabilities - labels) ** 2).mean() <= 0.75 * labels.var(ddof=0)


@parametrize_queries([product_recommendations])
def test_recommends_up_to_ten_unpurchased_products_per_buyer(result, data_dir):
    history = purchases_by_customer(data_dir, BEFORE_CUTOFF_PREDICATE)
    recommendations = offers_by_customer(result)
    catalogue = set().union(*history.values())
    assert set(recommendations) <= set(history)
    assert result.num_rows == sum(map(len, recommendations.values()))
    for customer, purchased in history.items():
        recommended = recommendations[customer]
        assert recommended.keys() <= catalogue and purchased.isdisjoint(recommended)
        assert sorted(recommended.values()) == list(
            range(1, min(10, len(catalogue) - len(purchased)) + 1)
        )


@parametrize_queries([product_recommendations], ["sample_dir"])
def test_recommendation_hit_rate_beats_popularity_baseline(result, data_dir):
    history = purchases_by_customer(data_dir, BEFORE_CUTOFF_PREDICATE)
    held_out = purchases_by_customer(data_dir, f"NOT {BEFORE_CUTOFF_PREDICATE}")
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommendations = offers_by_customer(result)
    hits = Counter()
    for customer in history.keys() & held_out.keys():
        purchased = history[customer]
        popular = [
            product
            for product in ranking[: len(purchased) + 10]
            if product not in purchased
        ]
        hits["model"] += not held_out[customer].isdisjoint(recommendations[customer])
        hits["best sellers"] += not held_out[customer].isdisjoint(popular[:10])
    assert hits["model"] > hits["best sellers"]


@parametrize_queries([category_demand_forecast])
def test_forecast_covers_26_weeks_for_every_known_category(result, data_dir):
    statement = f"""
        SELECT category, week_start,
               coalesce(sum(quantity) FILTER (order_day - week_start BETWEEN 0 AND 6), 0)
                   AS actual_units
        FROM {SALES_SUBQUERY}, (SELECT DATE '2024-07-01' + 7 * range::INTEGER AS week_start FROM range(26))
        GROUP BY ALL HAVING bool_or({BEFORE_CUTOFF_PREDICATE})"""
    assert_same_table(
        result.drop("forecast_units"), run_reference_sql(data_dir, statement)
    )
    assert all(
        0 <= units < float("inf") for units in result["forecast_units"].to_pylist()
    )


@parametrize_queries([category_demand_forecast], ["sample_dir"])
def test_forecast_beats_last_years_mean(result, data_dir):
    statement = f"""SELECT category, sum(quantity)::DOUBLE / 52 AS mean FROM {SALES_SUBQUERY}
                    WHERE DATE '2024-07-01' - order_day BETWEEN 1 AND 364 GROUP BY category"""
    forecasts = pd.merge(
        result.to_pandas(),
        run_reference_sql(data_dir, statement).to_pandas(),
        how="left",
    )
    errors = (
        forecasts[["forecast_units", "mean"]]
        .fillna(0)
        .sub(forecasts["actual_units"], axis=0)
        .abs()
    )
    assert errors["forecast_units"].sum() < errors["mean"].sum()


@parametrize_queries([product_category_model])
def test_every_product_gets_a_prediction_from_training_labels(result, data_dir):
    statement = """
        SELECT product_id, nullif(lower(trim(category, ' ')), '') AS label,
               CASE WHEN label IS NULL THEN 'unlabelled'
                    WHEN product_id % 5 = 0 THEN 'test' ELSE 'train' END AS role
        FROM products"""
    assert_same_table(result.drop("predicted"), run_reference_sql(data_dir, statement))
    training_labels = {
        row["label"] for row in result.to_pylist() if row["role"] == "train"
    }
    assert set(result["predicted"].to_pylist()) <= training_labels


@parametrize_queries([product_category_model], ["sample_dir"])
def test_held_out_category_accuracy_meets_threshold(result):
    held_out = result.to_pandas().query("role == 'test'")
    min_accuracy = 0.8 if len(held_out) >= 1000 else 0.65
    assert (held_out["predicted"] == held_out["label"]).mean() >= min_accuracy


@pytest.fixture(scope="module")
def past_only_dir(odd_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("past")
    write_feeds(folder, generate_edge_case_feeds())
    statement = f"FROM raw_orders SEMI JOIN (FROM dated_lines WHERE {BEFORE_CUTOFF_PREDICATE}) USING (record_id)"
    pq.write_table(run_reference_sql(odd_dir, statement), folder / "raw_orders.parquet")
    return str(folder)


@parametrize_queries(
    [repeat_purchase_model, category_demand_forecast, product_recommendations],
    ["odd_dir"],
)
def test_orders_after_cutoff_do_not_leak_into_predictions(
    spark, query, result, past_only_dir
):
    predictions = query(spark, past_only_dir).drop("bought", "actual_units").toArrow()
    assert_same_table(predictions, result.select(predictions.column_names))
