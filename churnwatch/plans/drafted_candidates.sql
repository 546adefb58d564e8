-- The capped candidates with their prompt and the default template's draft.
SELECT c.rank, c.customer_id, c.churn_score, p.prompt,
       CASE WHEN p.prompt IS NOT NULL THEN
           'Dear ' || c.full_name || ',' || chr(10)
           || 'we value you as a ' || c.segment || ' customer and want to make sure we serve you well. '
           || 'As a thank-you we would like to offer you a fee-free month and a personal review of '
           || 'your accounts. Simply reply and we will arrange it.' || chr(10) || 'Customer Success'
       END AS completion
FROM (@capped_candidates) c JOIN (@retention_prompt) p ON p.customer_id = c.customer_id
