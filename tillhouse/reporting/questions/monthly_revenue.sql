-- How does revenue develop from month to month, and how much of it is refunded?
SELECT month, orders, revenue, refunds,
       revenue - lag(revenue) OVER (ORDER BY month) AS revenue_change,
       sum(revenue) OVER (PARTITION BY year(month) ORDER BY month) AS year_to_date
FROM (
    SELECT make_date(year(order_date), month(order_date), 1) AS month, count(*) AS orders,
           sum(total_amount) AS revenue, sum(total_amount) FILTER (WHERE total_amount < 0) AS refunds
    FROM ${silver}.silver_orders
    GROUP BY 1
) AS months
ORDER BY month
