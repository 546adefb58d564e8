-- Messages and mean score at contact for every value of every dimension.
WITH related AS (
    SELECT i.churn_score AS score, v.*
    FROM agent_intervention_log i LEFT JOIN (@analyst_view) v ON v.customer_id = i.customer_id),
cut AS (
    SELECT churn_score AS score, unnest([
        {'dimension': 'intervention_id', 'value': intervention_id},
        {'dimension': 'customer_id', 'value': customer_id},
        {'dimension': 'generated_email', 'value': generated_email},
        {'dimension': 'created_at', 'value': strftime(created_at, '%Y-%m-%d %H:%M:%S.%f')}], recursive := true)
    FROM agent_intervention_log
    UNION ALL
    SELECT score, unnest([
        {'dimension': 'full_name', 'value': full_name}, {'dimension': 'email', 'value': email},
        {'dimension': 'segment', 'value': segment}, {'dimension': 'risk_class', 'value': risk_class},
        {'dimension': 'email_sent_7d', 'value': CAST(email_sent_7d AS VARCHAR)},
        {'dimension': 'computed_at', 'value': strftime(computed_at, '%Y-%m-%d %H:%M:%S.%f')},
        {'dimension': 'email_sent_at', 'value': strftime(email_sent_at, '%Y-%m-%d %H:%M:%S.%f')}], recursive := true)
    FROM related)
SELECT dimension, value, COUNT(*) AS emails,
       CAST(SUM(CAST(score AS DECIMAL(38, 18))) AS DOUBLE) / COUNT(score) AS avg_intervention_score
FROM cut GROUP BY dimension, value
