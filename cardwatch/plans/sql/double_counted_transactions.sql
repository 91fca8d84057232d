-- Transactions stored in both ledgers.
SELECT v.transaction_id,
       v.amount AS valid_amount,
       f.amount AS fraud_amount,
       f.fraud_type,
       v.created_at AS valid_created_at,
       f.created_at AS fraud_created_at
FROM valid_transactions v
JOIN fraud_transactions f USING (transaction_id)
