SELECT i.intervention_id, i.customer_id, i.churn_score AS intervention_score, i.created_at,
       v.segment, v.risk_class, v.churn_score
FROM agent_intervention_log i LEFT JOIN (@analyst_view) v ON i.customer_id = v.customer_id
