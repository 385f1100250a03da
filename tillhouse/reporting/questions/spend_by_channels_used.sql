-- Do customers who meet the shop through more channels spend more?
SELECT e.channels_used, count(*) AS customers, count(p.customer_id) AS buyers, sum(p.total_spend) AS total_spend
FROM omni_channel_engagement AS e
LEFT JOIN purchase_behavior AS p ON p.customer_id = e.customer_id
GROUP BY e.channels_used
ORDER BY e.channels_used
