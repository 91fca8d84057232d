-- Cards that bought at a store type and country, and those of them with a first blocked payment afterwards.
WITH purchases AS (
    SELECT v.merchant_category, v.location, v.user_id, v.event_time < f.first_fraud AS before_fraud
    FROM valid_transactions v
    LEFT JOIN (SELECT user_id, min(event_time) AS first_fraud FROM fraud_transactions GROUP BY user_id) f USING (user_id)
    WHERE v.user_id IS NOT NULL AND v.event_time IS NOT NULL
      AND v.transaction_id NOT IN (SELECT transaction_id FROM fraud_transactions)
), overall AS (
    SELECT 100.0::DOUBLE * count(DISTINCT user_id) FILTER (before_fraud) / count(DISTINCT user_id) AS share FROM purchases
), points AS (
    SELECT merchant_category, location, count(DISTINCT user_id) AS cards,
           count(DISTINCT user_id) FILTER (before_fraud) AS later_defrauded
    FROM purchases
    GROUP BY ALL
)
SELECT merchant_category, location, cards, later_defrauded,
       100.0::DOUBLE * later_defrauded / cards AS share,
       CASE WHEN overall.share > 0 THEN 100.0::DOUBLE * later_defrauded / cards / overall.share ELSE 0.0 END AS lift
FROM points, overall
