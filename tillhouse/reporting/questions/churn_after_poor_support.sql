-- Are customers who rated support poorly more often at risk?
SELECT unhappy.customer_id IS NOT NULL AS rated_poorly, r.risk, count(*) AS customers
FROM churn_prediction AS r
LEFT JOIN (SELECT DISTINCT customer_id FROM ${silver}.silver_tickets WHERE rating <= 2) AS unhappy
  ON unhappy.customer_id = r.customer_id
GROUP BY 1, 2
ORDER BY 1, 2
