-- Distinct account to marketing code pairs, values unchanged.
SELECT DISTINCT account_number, marketing_code FROM account_view
