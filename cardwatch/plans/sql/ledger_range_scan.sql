-- Valid ledger rows inserted in [2026-03-08 00:00, 2026-03-08 06:00), all columns.
SELECT transaction_id, user_id, event_time, merchant_category, amount, location,
       NULL::VARCHAR AS fraud_type, NULL::VARCHAR AS fraud_reason, raw_json, created_at
FROM valid_transactions
WHERE created_at >= TIMESTAMP '2026-03-08 00:00:00' AND created_at < TIMESTAMP '2026-03-08 06:00:00'
