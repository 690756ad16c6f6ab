-- uses: general_ledger_all_sources, general_ledger_corrected
WITH old AS (SELECT * EXCLUDE (unique_id, running_balance, running_converted_balance) FROM general_ledger_all_sources),
    new AS (SELECT * EXCLUDE (unique_id, running_balance, running_converted_balance) FROM general_ledger_corrected)
SELECT *, 'from prod' AS source FROM (FROM old EXCEPT FROM new)
UNION ALL
SELECT *, 'from dev' FROM (FROM new EXCEPT FROM old)
