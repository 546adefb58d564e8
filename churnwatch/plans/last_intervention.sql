SELECT customer_id, MAX(created_at) AS last_created_at
FROM agent_intervention_log
WHERE created_at > TIMESTAMP '2026-06-24 00:00:00'
GROUP BY customer_id
