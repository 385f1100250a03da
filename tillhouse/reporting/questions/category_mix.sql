-- Through which sales channels does each category earn its revenue?
SELECT category, sum(amount) AS revenue,
       sum(amount) FILTER (WHERE channel IN ('web', 'app')) AS online,
       sum(amount) FILTER (WHERE channel IN ('store', 'phone')) AS offline
FROM ${silver}.silver_lines
GROUP BY category
ORDER BY revenue DESC, category NULLS LAST
