from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, grouping_id, trunc

from tests.support import assert_rows, collect_stage_metrics
from tillhouse.analytics import products


def test_cube_scales_task_count_with_input_and_is_exact_under_customer_skew(
    spark, monkeypatch
):
    monkeypatch.setattr(products, "CUBE_LINES_PER_TASK", 100)
    orders = spark.range(4000).selectExpr(
        "id", "id div 4 AS order_id", "if(id < 1000, 0, id div 20) AS customer_id"
    )
    lines = orders.selectExpr(
        "*",
        "date_add(DATE '2024-01-01', int(order_id % 3 * 31)) AS order_date",
        "string(nullif(id % 3, 0)) AS category",
        "string(nullif(order_id % 2, 0)) AS channel",
        "string(nullif(customer_id % 3, 1)) AS country",
        "int(id % 5 - 1) AS quantity",
        "CAST(id / 4 AS decimal(38,2)) AS amount",
    )
    actual_rows = []
    stages = collect_stage_metrics(
        spark, lambda: actual_rows.extend(products.build_sales_cube(lines).collect())
    )
    assert max(stage.numTasks() for stage in stages) >= 40
    aggregates = [
        F.sum("quantity"),
        F.sum("amount"),
        count_distinct("order_id"),
        count_distinct("customer_id"),
    ]
    expected_df = lines.withColumn("month", trunc("order_date", "month")).cube(
        *products.CUBE_BITS
    )
    expected_df = expected_df.agg(*aggregates, grouping_id().alias("rolled_up"))
    assert_rows(expected_df.select("rolled_up", *expected_df.columns[:-1]), actual_rows)
