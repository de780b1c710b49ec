-- Per feed, account and month: money in and out, transactions, counterparties.
-- ledger_rows: the rows of the unified ledger (ts, feed, acc, dacc, amt).
SELECT feed AS transaction_src, acc AS src_account_number, CAST(date_trunc('month', CAST(ts AS DATE)) AS DATE) AS month,
       coalesce(sum(amt) FILTER (WHERE amt >= 0), 0) AS money_in, coalesce(sum(amt) FILTER (WHERE amt < 0), 0) AS money_out,
       count(*) AS transactions, count(DISTINCT dacc) AS counterparties
FROM ledger_rows WHERE ts IS NOT NULL GROUP BY ALL
