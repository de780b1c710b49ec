-- Money leaving one own product group for another, per month.
-- daily_flows: the rows of the daily flow snapshot.
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, src_portfolio, src_product_group, dst_portfolio,
       dst_product_group, -sum(transaction_amount) AS moved, sum(transaction_count) AS transfers
FROM daily_flows WHERE flow_direction = 'OUT' AND src_product_group IS NOT NULL AND dst_product_group IS NOT NULL
GROUP BY ALL
