-- Money per month between institution pairs by direction, names trimmed and upper-cased.
-- daily_flows: the rows of the daily flow snapshot.
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       nullif(upper(regexp_replace(src_fi, '^[\pZ\s\x0B\x85]+|[\pZ\s\x0B\x85]+$', '', 'g')), '') AS src_fi,
       nullif(upper(regexp_replace(dst_fi, '^[\pZ\s\x0B\x85]+|[\pZ\s\x0B\x85]+$', '', 'g')), '') AS dst_fi,
       flow_direction, coalesce(sum(transaction_amount), 0) AS amount, sum(transaction_count) AS flows
FROM daily_flows GROUP BY ALL
