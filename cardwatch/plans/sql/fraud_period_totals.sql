-- Fraud ledger rows inserted in [2026-03-08 18:00, 2026-03-09 00:00).
SELECT count(*)::BIGINT AS fraud_count,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS fraud_amount
FROM fraud_transactions
WHERE created_at >= TIMESTAMP '2026-03-08 18:00:00' AND created_at < TIMESTAMP '2026-03-09 00:00:00'
