SELECT segment,
       CAST(ROUND(SUM(CAST(churn_score AS DECIMAL(10, 3))) / CAST(COUNT(*) AS DECIMAL(38, 0)), 3) AS DOUBLE) AS avg_churn_score,
       CAST(COUNT(*) AS BIGINT) AS customer_count
FROM (@analyst_view) v
GROUP BY segment
ORDER BY avg_churn_score DESC, segment ASC NULLS LAST
