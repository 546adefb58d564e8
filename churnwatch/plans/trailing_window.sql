SELECT * FROM fact_transaction_ledger WHERE posting_date >= TIMESTAMP '2026-06-01 00:00:00'
