SELECT customer_id, prompt, completion, CAST(NULL AS VARCHAR) AS error FROM (@drafted_candidates) d
