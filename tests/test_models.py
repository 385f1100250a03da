"""Tests for model quality on held-out data, temporal data leakage, and behaviour with insufficient training data."""

from datetime import datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tests import metrics
from tests.awkward import generate_edge_case_tables
from tests.support import assert_matches_sql, connect_duckdb, write_tables
from tillhouse.marts.duckdb_sql import CLEAN_LINES, CLEAN_ORDERS
from tillhouse.models.demand import demand_forecast
from tillhouse.models.fraud import fraud_model, order_anomaly_scores
from tillhouse.models.lifecycle import churn_model, customer_value_model
from tillhouse.models.recommendations import product_recommendations
from tillhouse.models.response import campaign_response_model
from tillhouse.models.segments import customer_clusters
from tillhouse.models.training import CUTOFF
from tillhouse.session import run_concurrently

OUTCOMES = f"""
SELECT customer_id, count(*) FILTER (order_date - DATE '2025-01-01' BETWEEN 0 AND 179) = 0 AS churned,
       coalesce(sum(total_amount) FILTER (order_date - DATE '2025-01-01' BETWEEN 0 AND 179), 0) AS actual_spend
FROM ({CLEAN_ORDERS}) GROUP BY customer_id HAVING min(order_ts) < '2025-01-01'"""


def test_churn_model_meets_auc_and_calibration_thresholds(spark, data_dir):
    result = churn_model(spark, data_dir)
    assert_matches_sql(
        result.drop("churn_probability"),
        f"SELECT customer_id, churned FROM ({OUTCOMES})",
        data_dir,
    )
    scored = result.toPandas()
    assert metrics.area_under_roc(scored.churn_probability, scored.churned) >= 0.8
    assert scored.churn_probability.mean() == pytest.approx(
        scored.churned.mean(), abs=0.1
    )


def test_customer_value_model_meets_rank_correlation_and_calibration_thresholds(
    spark, data_dir
):
    result = customer_value_model(spark, data_dir)
    assert_matches_sql(
        result.drop("predicted_spend"),
        f"SELECT customer_id, actual_spend FROM ({OUTCOMES})",
        data_dir,
    )
    scored = result.toPandas()
    assert metrics.rank_correlation(scored.predicted_spend, scored.actual_spend) >= 0.5
    assert 0.5 <= scored.predicted_spend.sum() / float(scored.actual_spend.sum()) <= 2


def test_five_clusters_explain_most_of_the_variance(spark, data_dir):
    clustered = customer_clusters(spark, data_dir).toPandas()
    assert set(clustered.cluster) == set(range(5))
    assert metrics.unexplained_variance(clustered) <= 0.3


def test_fraud_model_meets_auc_threshold(spark, data_dir):
    result = fraud_model(spark, data_dir)
    holdout_sql = f"SELECT order_id, chargeback FROM ({CLEAN_ORDERS}) WHERE order_ts >= '2025-01-01'"
    assert_matches_sql(result.drop("fraud_probability"), holdout_sql, data_dir)
    scored = result.toPandas()
    assert metrics.area_under_roc(scored.fraud_probability, scored.chargeback) >= 0.83


def test_unsupervised_anomaly_scores_detect_chargebacks(spark, data_dir):
    scored = order_anomaly_scores(spark, data_dir).toPandas()
    labelled = scored.merge(
        pd.read_parquet(f"{data_dir}/shop_orders.parquet"),
        "outer",
        "order_id",
        validate="1:1",
    )
    assert labelled.anomaly_score.notna().all()
    assert metrics.area_under_roc(labelled.anomaly_score, labelled.chargeback) >= 0.85


def test_campaign_response_model_meets_auc_threshold(spark, data_dir):
    result = campaign_response_model(spark, data_dir)
    labels_sql = """
        SELECT DISTINCT touch_id, EXISTS (
            FROM campaign_touches WHERE touch_type = 'clicked' AND customer_id = m.customer_id
            AND campaign = m.campaign AND touch_ts BETWEEN m.touch_ts AND m.touch_ts + INTERVAL 168 HOUR) AS clicked
        FROM campaign_touches AS m
        WHERE touch_type = 'sent' AND customer_id IS NOT NULL AND campaign IS NOT NULL AND touch_ts >= '2025-01-01'"""
    assert_matches_sql(result.drop("click_probability"), labels_sql, data_dir)
    scored = result.toPandas()
    assert metrics.area_under_roc(scored.click_probability, scored.clicked) >= 0.68


def test_recommendations_outperform_popularity_baseline(spark, data_root):
    folder = str(data_root / "sf0.1")
    assert (
        metrics.hit_ratio_vs_popularity_baseline(
            product_recommendations(spark, folder).toPandas(), folder
        )
        >= 1.1
    )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_recommends_up_to_ten_unpurchased_products_per_buyer(spark, request, folder):
    folder = request.getfixturevalue(folder)
    recommendations = (
        product_recommendations(spark, folder).toPandas().sort_values("position")
    )
    with connect_duckdb(folder) as conn:
        sql = f"""SELECT customer_id, list(product_id) FROM ({CLEAN_LINES})
            WHERE quantity > 0 AND order_date < '2025-01-01' GROUP BY customer_id"""
        purchases_by_customer = {
            customer: set(products) for customer, products in conn.sql(sql).fetchall()
        }
    catalog = set().union(*purchases_by_customer.values())
    assert set(recommendations.customer_id) <= purchases_by_customer.keys()
    for customer, purchased in purchases_by_customer.items():
        customer_recs = recommendations[recommendations.customer_id == customer]
        assert list(customer_recs.position) == list(
            range(1, min(10, len(catalog - purchased)) + 1)
        )
        assert (
            customer_recs.product_id.is_unique
            and set(customer_recs.product_id) <= catalog - purchased
        )
        assert customer_recs.score.is_monotonic_decreasing


def test_forecast_outperforms_seasonal_naive_baseline(spark, data_dir):
    forecast = demand_forecast(spark, data_dir).toPandas()
    assert (
        set(forecast.groupby("category").size()) == {28}
        and (forecast.forecast_units >= 0).all()
    )
    assert metrics.error_ratio_vs_seasonal_naive(forecast, data_dir) <= 0.95


def write_tables_with_modified_future(folder, **overrides: dict) -> str:
    """Write the edge-case tables, overriding the given columns in every row at or after the cutoff."""
    tables = generate_edge_case_tables(seed=1)
    for name, values in overrides.items():
        for row in tables[name]:
            event_time = (
                row.get("order_ts") or row.get("touch_ts") or row.get("export_date")
            )
            if event_time and datetime.fromisoformat(event_time.isoformat()) >= CUTOFF:
                row.update(values)
    return write_tables(folder, **tables)


POST_CUTOFF_OVERRIDES = {
    "shop_orders": {"customer_id": 2, "total_amount": Decimal("77.00")},
    "campaign_touches": {"touch_type": "unsubscribed"},
    "support_items": {"item": '{"rating":{"N":"1"}}'},
}


@pytest.mark.parametrize(
    "model, changes",
    [
        (churn_model, POST_CUTOFF_OVERRIDES),
        (customer_value_model, POST_CUTOFF_OVERRIDES),
        (fraud_model, {"shop_orders": {"chargeback": True}}),
    ],
    ids=["churn", "spend", "fraud"],
)
def test_post_cutoff_data_does_not_leak_into_scores(
    spark, awkward_dir, tmp_path, model, changes
):
    folders = [awkward_dir, write_tables_with_modified_future(tmp_path, **changes)]
    before, after = run_concurrently(
        spark,
        lambda folder: dict(row[:2] for row in model(spark, folder).collect()),
        folders,
    )
    assert before and np.isfinite(list(before.values())).all()
    assert after == pytest.approx(before, rel=1e-6, abs=1e-9)


def test_models_accept_empty_tables(spark, empty_dir):
    models = [
        churn_model,
        customer_value_model,
        customer_clusters,
        fraud_model,
        order_anomaly_scores,
    ]
    models += [campaign_response_model, product_recommendations, demand_forecast]
    assert run_concurrently(
        spark, lambda model: model(spark, empty_dir).count(), models
    ) == [0] * len(models)


def test_models_return_scores_with_insufficient_training_data(spark, tmp_path):
    order = {"customer_id": 1, "total_amount": Decimal("-1.00")}
    folder = write_tables(
        tmp_path,
        shop_customers=[{"customer_id": 1}],
        shop_orders=[
            order | {"order_id": 1, "order_ts": datetime(2024, 12, 31)},
            order | {"order_id": 2, "order_ts": CUTOFF},
        ],
        campaign_touches=[
            {
                "touch_id": 1,
                "customer_id": 9,
                "campaign": "c",
                "touch_type": "sent",
                "touch_ts": CUTOFF,
            }
        ],
    )
    models = [
        churn_model,
        customer_value_model,
        fraud_model,
        campaign_response_model,
        customer_clusters,
    ]
    for (row,) in run_concurrently(
        spark, lambda model: model(spark, folder).collect(), models
    ):
        assert 0 <= row[1] <= 1
