-- Rows delivered more than once.
SELECT key_hash, transaction_date, last_updated_date, transaction_amount, count(*) AS copies
FROM posting_revisions
GROUP BY key_hash, transaction_date, last_updated_date, account_number, transaction_amount,
         transaction_status, description, channel
HAVING count(*) > 1
