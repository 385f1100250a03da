-- Which fraud flags are borne out by chargebacks?
SELECT coalesce(f.amount_flag, false) AS amount_flag, coalesce(f.burst_flag, false) AS burst_flag,
       count(*) AS orders, count(*) FILTER (WHERE o.chargeback) AS chargebacks,
       sum(o.total_amount) FILTER (WHERE o.chargeback) AS disputed_amount
FROM ${silver}.silver_orders AS o
LEFT JOIN fraud_detection AS f ON f.order_id = o.order_id
GROUP BY 1, 2
ORDER BY 1, 2
