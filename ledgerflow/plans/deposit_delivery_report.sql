-- Rows, distinct rows, repeated ids and shared ids per deposit feed.
WITH feeds AS (
    SELECT 'classic' AS feed, * FROM deposits_classic
    UNION ALL
    SELECT 'plus' AS feed, * FROM deposits_plus
),
ids AS (SELECT DISTINCT feed, transaction_id FROM feeds)
SELECT f.feed,
       count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM feeds g WHERE g.feed = f.feed)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT transaction_id FROM feeds g WHERE g.feed = f.feed GROUP BY transaction_id HAVING count(*) > 1)) AS repeated_ids,
       (SELECT count(*) FROM ids a JOIN ids b ON a.transaction_id = b.transaction_id AND a.feed = f.feed AND b.feed <> f.feed) AS shared_ids
FROM feeds f GROUP BY f.feed
