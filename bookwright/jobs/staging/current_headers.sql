-- Each document's highest version, with the rates at which reports and the ledger convert it.
SELECT *,
    coalesce(
        CASE WHEN txn_type <> 'deposit' THEN exchange_rate
             WHEN total_amount <> 0 THEN
                 -- Whole-number division, since DuckDB divides decimals as doubles.
                 sign(home_total_amount) * sign(total_amount) * 0.00000001
                 * ((abs(home_total_amount * 100)::HUGEINT * 200000000 + abs(total_amount * 100)::HUGEINT)
                    // abs(total_amount * 200)::HUGEINT)::DECIMAL(18, 0)
        END, 1)::DECIMAL(18, 8) AS report_rate,
    (CASE WHEN currency_id = 'USD' THEN 1 ELSE report_rate END)::DECIMAL(19, 8) AS posting_rate,
    report_rate::DECIMAL(19, 8) AS rate
FROM txn_headers
QUALIFY row_number() OVER (PARTITION BY source_relation, txn_type, txn_id ORDER BY sync_token DESC) = 1
