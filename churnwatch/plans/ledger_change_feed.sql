SELECT * FROM fact_transaction_ledger
