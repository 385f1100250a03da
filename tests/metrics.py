"""Holdout evaluation metrics for the models, computed independently of Spark."""

import numpy as np
import pandas as pd

from tests.support import connect_duckdb
from tillhouse.marts.duckdb_sql import CLEAN_LINES


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    is_labeled = labels.notna()
    ranks = scores[is_labeled].rank()
    is_positive = labels[is_labeled].astype(bool)
    num_positive = is_positive.sum()
    num_negative = (~is_positive).sum()
    return (ranks[is_positive].sum() - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    )


def rank_correlation(x: pd.Series, y: pd.Series) -> float:
    return np.corrcoef(x.astype(float).rank(), y.astype(float).rank())[0, 1]


def unexplained_variance(clustered_df: pd.DataFrame) -> float:
    features = np.log1p(
        clustered_df[["recency_days", "frequency", "monetary"]]
        .astype(float)
        .clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(clustered_df["cluster"]).transform("mean")
    return (residuals**2).to_numpy().sum() / (features**2).to_numpy().sum()


def hit_ratio_vs_popularity_baseline(
    recommendations_df: pd.DataFrame, data_dir: str
) -> float:
    """Return the number of customers who later bought a recommended product, relative to a popularity baseline."""
    with connect_duckdb(data_dir) as conn:
        conn.register("suggestions", recommendations_df)
        return conn.sql(f"""
            WITH bought AS (
                SELECT DISTINCT customer_id, product_id, order_date < '2025-01-01' AS early
                FROM ({CLEAN_LINES}) WHERE quantity > 0
            ), earlier AS (FROM bought WHERE early), later AS (FROM bought WHERE NOT early), best_sellers AS (
                SELECT customer_id, product_id
                FROM (SELECT DISTINCT customer_id FROM earlier) AS c,
                     (SELECT product_id, count(*) AS buyers FROM earlier GROUP BY 1) AS p
                WHERE NOT EXISTS (FROM earlier WHERE customer_id = c.customer_id AND product_id = p.product_id)
                QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY buyers DESC, product_id) <= 10
            )
            SELECT (SELECT count(DISTINCT customer_id) FROM suggestions JOIN later USING (customer_id, product_id))
                / (SELECT count(DISTINCT customer_id) FROM best_sellers JOIN later USING (customer_id, product_id))
        """).fetchall()[0][0]


def error_ratio_vs_seasonal_naive(forecast_df: pd.DataFrame, data_dir: str) -> float:
    """Return the forecast's absolute error relative to a baseline that repeats the last week before the forecast."""
    with connect_duckdb(data_dir) as conn:
        conn.register("forecast", forecast_df)
        return conn.sql(f"""
            SELECT sum(abs(forecast_units - actual_units)) / sum(abs(coalesce(units, 0) - actual_units))
            FROM forecast LEFT JOIN (
                SELECT category, order_date, sum(quantity) AS units FROM ({CLEAN_LINES})
                WHERE quantity > 0 AND order_date BETWEEN '2025-05-27' AND '2025-06-02' GROUP BY 1, 2
            ) AS week ON week.category = forecast.category AND dayofweek(order_date) = dayofweek(day)
        """).fetchall()[0][0]
