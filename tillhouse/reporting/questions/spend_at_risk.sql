-- How much past spend belongs to customers who may have left, by segment and in total?
SELECT grouping(c.segment) = 1 AS all_segments, c.segment, r.risk, count(*) AS customers,
       sum(p.total_spend) AS total_spend
FROM churn_prediction AS r
JOIN purchase_behavior AS p ON p.customer_id = r.customer_id
JOIN ${silver}.silver_customers AS c ON c.customer_id = r.customer_id
GROUP BY GROUPING SETS ((c.segment, r.risk), (r.risk))
ORDER BY all_segments, segment NULLS LAST, risk
