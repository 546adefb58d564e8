SELECT p.* FROM (@churn_predictions) p
WHERE NOT EXISTS (SELECT 1 FROM agent_intervention_log a
                  WHERE a.customer_id = p.customer_id
                    AND a.created_at > TIMESTAMP '2026-06-24 00:00:00')
