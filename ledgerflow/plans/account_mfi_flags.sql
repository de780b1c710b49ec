-- Owner flag per deposit account from the summary dated 2024-06-30 (run date 2024-07-01).
SELECT a.account_number, a.product_code, a.sub_product_code, a.marketing_code,
       CASE WHEN sum(m.all_retail_mfi_flag) > 0 THEN 'Y' ELSE 'N' END AS all_retail_mfi_flag
FROM deposit_accounts a
JOIN account_links l
  ON l.account_number = a.account_number AND l.product_code = a.product_code
 AND l.sub_product_code = a.sub_product_code AND l.legal_owner_indicator = 'Y'
LEFT JOIN customer_monthly m ON m.ocv_id = l.ocv_id AND m.summary_date = DATE '2024-06-30'
GROUP BY ALL
