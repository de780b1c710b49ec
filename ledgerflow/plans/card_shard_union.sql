-- Every card posting with its shard family and number.
SELECT *, substr(shard, 1, 1) AS family, TRY_CAST(substr(shard, 2) AS INTEGER) AS shard_number FROM card_postings
