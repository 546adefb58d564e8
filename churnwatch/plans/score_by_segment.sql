SELECT segment,
       CAST(SUM(CAST(round(churn_score * 100) AS BIGINT)) AS DOUBLE) / (COUNT(churn_score) * 100.0)::DOUBLE AS avg_score
FROM (@churn_predictions) p
GROUP BY segment
