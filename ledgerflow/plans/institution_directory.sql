-- Distinct BSB and name, the plus BSB renamed, with an empty interest rate.
SELECT DISTINCT
    bsb_number,
    CASE WHEN bsb_number = '016111' THEN 'Meridian Bank (Plus)' ELSE fi_name END AS fi_name,
    CAST(NULL AS VARCHAR) AS interest_rate
FROM bsb_directory
