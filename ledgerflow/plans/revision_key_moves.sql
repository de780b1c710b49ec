-- Keys whose revisions fall on two or more business days.
WITH d AS (SELECT DISTINCT * FROM posting_revisions)
SELECT key_hash, count(DISTINCT transaction_date) AS day_count, min(transaction_date) AS first_day,
       max(transaction_date) AS last_day, count(*) AS revisions
FROM d GROUP BY key_hash HAVING count(DISTINCT transaction_date) >= 2
