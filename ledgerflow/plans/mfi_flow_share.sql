-- Per day, flow of flagged, unflagged and unknown owners and the flagged share of the count.
-- daily_flows: the rows of the daily flow snapshot.
SELECT transaction_date,
       sum(transaction_amount) FILTER (WHERE all_retail_mfi_flag = 'Y') AS flagged_amount,
       sum(transaction_count) FILTER (WHERE all_retail_mfi_flag = 'Y') AS flagged_count,
       sum(transaction_amount) FILTER (WHERE all_retail_mfi_flag = 'N') AS unflagged_amount,
       sum(transaction_count) FILTER (WHERE all_retail_mfi_flag = 'N') AS unflagged_count,
       sum(transaction_amount) FILTER (WHERE all_retail_mfi_flag IS NULL) AS unknown_amount,
       sum(transaction_count) FILTER (WHERE all_retail_mfi_flag IS NULL) AS unknown_count,
       CAST(sum(transaction_count) FILTER (WHERE all_retail_mfi_flag = 'Y') AS DOUBLE) / sum(transaction_count) AS share
FROM daily_flows GROUP BY transaction_date
