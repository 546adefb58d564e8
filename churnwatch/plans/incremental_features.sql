-- The advanced snapshot equals a full recomputation at the new reporting time.
SELECT * FROM (@customer_features) f
