-- Cost-centre validity envelope per account key across the three ledgers.
WITH kept AS (
    SELECT
        CASE WHEN ledger = 'loan' THEN right(CAST(account_key AS VARCHAR), 9) ELSE CAST(account_key AS VARCHAR) END AS account_number,
        bsb,
        CASE ledger WHEN 'dda' THEN 'DDA' WHEN 'cda' THEN 'CDA' ELSE 'HL' END AS acc_type,
        sub_product_code, cost_centre, valid_from, valid_to
    FROM account_history
    WHERE (ledger = 'dda' AND product_code = 'DDA')
       OR (ledger = 'cda' AND product_code = 'CDA')
       OR (ledger = 'loan' AND product_code = 'ILS')
)
SELECT account_number, bsb, acc_type, sub_product_code, cost_centre,
       min(valid_from) AS effective_from_datetime, max(valid_to) AS effective_to_datetime
FROM kept
GROUP BY ALL
