-- Runs of at most 50 until one appends nothing: K candidates give
-- ceil(K / 50) full or partial runs and a last run of 0.
WITH k AS (SELECT COUNT(*) AS c FROM (@retention_candidates) r),
runs AS (SELECT CAST(g.run_id AS INTEGER) AS run_id, k.c
         FROM k, range(1, CAST(ceil(k.c / 50.0) AS BIGINT) + 2) g(run_id))
SELECT run_id, CAST(GREATEST(0, LEAST(50, c - 50 * (run_id - 1))) AS BIGINT) AS appended
FROM runs
