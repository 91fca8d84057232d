-- Validated against blocked counts and amounts per aligned six-hour period of
-- created_at, from the first to the last period, empty periods as zeros.
WITH ledger_rows AS (
    SELECT 'valid' AS ledger, amount, time_bucket(INTERVAL 6 HOUR, created_at) AS period_start
    FROM valid_transactions
    UNION ALL
    SELECT 'fraud' AS ledger, amount, time_bucket(INTERVAL 6 HOUR, created_at) AS period_start
    FROM fraud_transactions
),
periods AS (
    SELECT unnest(generate_series(min(period_start), max(period_start), INTERVAL 6 HOUR)) AS period_start
    FROM ledger_rows
),
per_period AS (
    SELECT period_start,
           count(*) FILTER (WHERE ledger = 'valid') AS valid_count,
           coalesce(sum(amount) FILTER (WHERE ledger = 'valid'), 0) AS valid_amount,
           count(*) FILTER (WHERE ledger = 'fraud') AS fraud_count,
           coalesce(sum(amount) FILTER (WHERE ledger = 'fraud'), 0) AS fraud_amount
    FROM ledger_rows
    GROUP BY period_start
),
figures AS (
    SELECT p.period_start,
           p.period_start + INTERVAL 6 HOUR AS period_end,
           coalesce(valid_count, 0)::BIGINT AS valid_count,
           coalesce(valid_amount, 0)::DECIMAL(22, 2) AS valid_amount,
           coalesce(fraud_count, 0)::BIGINT AS fraud_count,
           coalesce(fraud_amount, 0)::DECIMAL(22, 2) AS fraud_amount
    FROM periods p LEFT JOIN per_period USING (period_start)
)
SELECT period_start, period_end, valid_count, valid_amount, fraud_count, fraud_amount,
       (valid_count + fraud_count)::BIGINT AS total_count,
       (valid_amount + fraud_amount)::DECIMAL(22, 2) AS total_amount,
       CASE WHEN valid_amount + fraud_amount > 0
            THEN (valid_amount / (valid_amount + fraud_amount) * 100)::DOUBLE ELSE 0.0 END AS validation_rate,
       CASE WHEN valid_amount + fraud_amount > 0
            THEN (fraud_amount / (valid_amount + fraud_amount) * 100)::DOUBLE ELSE 0.0 END AS fraud_rate
FROM figures
