SELECT CASE target WHEN 'fact_transaction_ledger' THEN 'TXN' WHEN 'app_activity_logs' THEN 'LOG'
                   WHEN 'dim_customers' THEN 'USER' ELSE 'REJECT' END AS event_type,
       rows AS n
FROM (@stream_ingest) s
