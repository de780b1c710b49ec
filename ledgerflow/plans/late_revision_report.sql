-- Rows per business day by how many days after the day they were updated.
WITH r AS (SELECT transaction_date, greatest(date_diff('day', transaction_date, last_updated_date), 0) AS lag FROM posting_revisions)
SELECT transaction_date,
       count(*) AS rows,
       count(*) FILTER (WHERE lag = 0) AS same_day,
       count(*) FILTER (WHERE lag BETWEEN 1 AND 7) AS within_week,
       count(*) FILTER (WHERE lag BETWEEN 8 AND 31) AS within_month,
       count(*) FILTER (WHERE lag > 31) AS later,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM r GROUP BY transaction_date
