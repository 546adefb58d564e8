SELECT a.account_id, a.customer_id, t.transaction_ref, t.posting_date, t.transaction_code, t.amount
FROM dim_accounts a
LEFT JOIN fact_transaction_ledger t
       ON a.account_id = t.account_id AND t.posting_date >= TIMESTAMP '2026-06-01 00:00:00'
