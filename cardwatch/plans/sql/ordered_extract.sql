-- The export extract of the period ending 2026-03-09 00:00, by event time, nulls last.
SELECT transaction_id, user_id, event_time, merchant_category, amount, location, created_at
FROM valid_transactions
WHERE created_at >= TIMESTAMP '2026-03-08 18:00:00' AND created_at < TIMESTAMP '2026-03-09 00:00:00'
ORDER BY event_time ASC NULLS LAST
