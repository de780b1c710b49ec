-- One row per distinct failing raw row and failed check.
WITH c AS (SELECT *, count(*) AS occurrences FROM deposits_classic GROUP BY ALL),
p AS (SELECT *, count(*) AS occurrences FROM deposits_plus GROUP BY ALL),
t AS (SELECT *, count(*) AS occurrences FROM term_deposit_postings GROUP BY ALL),
k AS (SELECT *, count(*) AS occurrences FROM card_postings GROUP BY ALL),
types(v) AS (VALUES ('DIRECT_DEBIT'), ('BPAY'), ('SALARY'), ('TRANSFER'), ('PAYMENT'), ('BSB_ACC_NUM'), ('CARD'),
                    ('FEE'), ('PAYID'), ('INTEREST'), ('PAYTO'), ('DEPOSIT_WITHDRAWAL')),
dep AS (
    SELECT 'deposits_classic' AS feed, * FROM c UNION ALL SELECT 'deposits_plus', * FROM p
)
SELECT feed, transaction_id AS row_ref, 'null_time' AS "check", occurrences FROM dep WHERE transaction_datetime IS NULL
UNION ALL SELECT feed, transaction_id, 'null_amount', occurrences FROM dep WHERE transaction_amount IS NULL
UNION ALL SELECT feed, transaction_id, 'open_day', occurrences FROM dep WHERE transaction_datetime >= TIMESTAMPTZ '2024-07-01 00:00:00+00'
UNION ALL SELECT feed, transaction_id, 'unknown_type', occurrences FROM dep WHERE transaction_type IS NULL OR transaction_type NOT IN (SELECT v FROM types)
UNION ALL SELECT feed, transaction_id, 'repeat', occurrences FROM dep WHERE occurrences > 1
UNION ALL SELECT 'term_deposit_postings', NULL, 'null_time', occurrences FROM t WHERE post_date IS NULL
UNION ALL SELECT 'term_deposit_postings', NULL, 'null_amount', occurrences FROM t WHERE amount IS NULL
UNION ALL SELECT 'term_deposit_postings', NULL, 'unknown_type', occurrences FROM t WHERE tran_type IS NULL OR tran_type NOT IN ('C', 'D')
UNION ALL SELECT 'term_deposit_postings', NULL, 'repeat', occurrences FROM t WHERE occurrences > 1
UNION ALL SELECT 'card_postings', NULL, 'null_time', occurrences FROM k WHERE record_from IS NULL
UNION ALL SELECT 'card_postings', NULL, 'null_amount', occurrences FROM k WHERE amount_cents IS NULL
UNION ALL SELECT 'card_postings', NULL, 'unknown_type', occurrences FROM k WHERE kind IS NULL OR kind NOT IN ('D', 'C')
UNION ALL SELECT 'card_postings', NULL, 'repeat', occurrences FROM k WHERE occurrences > 1
