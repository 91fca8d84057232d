-- Blocked amounts of each cardholder with stored fraud, and the spending after the first alert.
WITH blocked AS (
    SELECT user_id, COUNT(*) AS blocked_count, COALESCE(SUM(amount), 0) AS blocked_amount, MIN(created_at) AS first_alert
    FROM fraud_transactions
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT b.user_id,
       b.blocked_count,
       b.blocked_amount,
       b.first_alert,
       COUNT(v.user_id) AS later_count,
       COALESCE(SUM(v.amount), 0) AS later_amount
FROM blocked b
LEFT JOIN valid_transactions v
  ON v.user_id = b.user_id
 AND v.event_time > b.first_alert
 AND NOT EXISTS (SELECT 1 FROM fraud_transactions f WHERE f.transaction_id = v.transaction_id)
GROUP BY ALL
