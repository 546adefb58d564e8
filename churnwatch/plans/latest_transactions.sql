SELECT CAST(ROW_NUMBER() OVER (ORDER BY posting_date DESC, transaction_ref ASC, amount ASC) AS INTEGER) AS rank, *
FROM fact_transaction_ledger ORDER BY rank LIMIT 20
