-- Days holding a row updated on or after the first delivery's mark.
WITH m AS (SELECT max(last_updated_date) AS mark FROM posting_revisions WHERE last_updated_date <= DATE '2024-03-31')
SELECT transaction_date, count(*) AS rows_in_day,
       count(*) FILTER (WHERE last_updated_date >= (SELECT mark FROM m)) AS changed_rows
FROM posting_revisions GROUP BY transaction_date
HAVING count(*) FILTER (WHERE last_updated_date >= (SELECT mark FROM m)) > 0
