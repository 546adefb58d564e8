SELECT * FROM (@churn_predictions) p
