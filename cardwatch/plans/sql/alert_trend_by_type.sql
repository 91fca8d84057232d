-- Stored fraud per aligned six-hour period and fraud type: rows, amount, cardholders.
SELECT time_bucket(INTERVAL 6 HOUR, created_at) AS period_start,
       fraud_type,
       count(*)::BIGINT AS alerts,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS amount,
       count(DISTINCT user_id)::BIGINT AS users
FROM fraud_transactions
GROUP BY 1, 2
