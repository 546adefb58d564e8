-- The whole ledger arrives in the first trigger, so it runs retention run 1.
SELECT * FROM (@retention_run) r
