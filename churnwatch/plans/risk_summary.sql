SELECT CAST(COUNT(*) AS BIGINT) AS total,
       CAST(SUM(CASE WHEN risk_class = 'HIGH' THEN 1 ELSE 0 END) AS BIGINT) AS high,
       CAST(SUM(CASE WHEN risk_class = 'MEDIUM' THEN 1 ELSE 0 END) AS BIGINT) AS medium,
       CAST(SUM(CASE WHEN risk_class = 'LOW' THEN 1 ELSE 0 END) AS BIGINT) AS low,
       CAST(ROUND(SUM(CAST(churn_score AS DECIMAL(10, 2))) / CAST(COUNT(*) AS DECIMAL(38, 0)), 3) AS DOUBLE) AS avg_score
FROM (@churn_predictions) p
