-- Valid payments over ten times the mean of the cardholder's earlier ones, of which there are at least five.
WITH payments AS (
    SELECT * FROM valid_transactions WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND amount > 0
), judged AS (
    SELECT transaction_id, user_id, event_time, merchant_category, amount, location,
           count(*) OVER earlier AS earlier_count,
           coalesce(sum(amount) OVER earlier, 0) AS earlier_amount
    FROM payments
    WINDOW earlier AS (PARTITION BY user_id ORDER BY event_time
                       RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT * FROM judged
WHERE earlier_count >= 5 AND amount * earlier_count > 10 * earlier_amount
