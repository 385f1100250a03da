-- In which three months did each category fetch its highest prices?
SELECT category, place, month, units, revenue
FROM (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY avg_price DESC, month) AS place
    FROM pricing_trends
) AS ranked
WHERE place <= 3
ORDER BY category NULLS LAST, place
