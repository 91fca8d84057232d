-- Validated and blocked counts and amounts per merchant category, with the fraud share.
WITH ledger_rows AS (
    SELECT 'valid' AS ledger, merchant_category, amount FROM valid_transactions
    UNION ALL
    SELECT 'fraud' AS ledger, merchant_category, amount FROM fraud_transactions
),
agg AS (
    SELECT merchant_category,
           count(*) FILTER (WHERE ledger = 'valid')::BIGINT AS valid_count,
           coalesce(sum(amount) FILTER (WHERE ledger = 'valid'), 0)::DECIMAL(22, 2) AS valid_amount,
           count(*) FILTER (WHERE ledger = 'fraud')::BIGINT AS fraud_count,
           coalesce(sum(amount) FILTER (WHERE ledger = 'fraud'), 0)::DECIMAL(22, 2) AS fraud_amount
    FROM ledger_rows
    GROUP BY merchant_category
)
SELECT merchant_category, valid_count, valid_amount, fraud_count, fraud_amount,
       CASE WHEN valid_amount + fraud_amount > 0
            THEN (fraud_amount / (valid_amount + fraud_amount) * 100)::DOUBLE ELSE 0.0 END AS fraud_share
FROM agg
