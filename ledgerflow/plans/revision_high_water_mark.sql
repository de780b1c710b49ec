-- Mark after the first delivery and the days a load from it rereads.
WITH m AS (SELECT max(last_updated_date) AS mark FROM posting_revisions WHERE last_updated_date <= DATE '2024-03-31')
SELECT m.mark AS high_water_mark,
       (SELECT count(DISTINCT transaction_date) FROM posting_revisions p WHERE p.last_updated_date >= m.mark) AS reloaded_days
FROM m
