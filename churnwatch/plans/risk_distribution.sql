SELECT risk_class, CAST(COUNT(*) AS BIGINT) AS n FROM (@churn_predictions) p GROUP BY risk_class
