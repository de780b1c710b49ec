-- Legs per payment id before lookups, and whether the payment id pairs.
WITH legs AS (
    SELECT 'classic' AS feed, account_number, coalesce(transfer_puid, payment_puid, bpay_puid) AS puid,
           coalesce(transfer_destination_account_number, payment_other_entity_account_number) AS dst
    FROM deposits_classic WHERE transaction_datetime < TIMESTAMPTZ '2024-07-01 00:00:00+00'
    UNION ALL
    SELECT 'plus', account_number, coalesce(transfer_puid, payment_puid, bpay_puid),
           coalesce(transfer_destination_account_number, payment_other_entity_account_number)
    FROM deposits_plus WHERE transaction_datetime < TIMESTAMPTZ '2024-07-01 00:00:00+00'
)
SELECT puid AS transaction_puid, count(*) AS leg_count, count(dst) AS counterparty_legs,
       count(DISTINCT account_number) AS account_count, count(DISTINCT feed) AS feed_count,
       count(dst) = 2 AND count(DISTINCT account_number) >= 2 AS pairable
FROM legs WHERE puid IS NOT NULL GROUP BY puid
