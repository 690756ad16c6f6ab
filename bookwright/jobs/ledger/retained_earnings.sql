-- uses: company_earnings
SELECT * REPLACE (
    (sum(period_net_change) OVER so_far)::DECIMAL(19, 4) AS period_ending_balance,
    (sum(period_net_converted_change) OVER so_far)::DECIMAL(19, 4) AS period_ending_converted_balance,
    (sum(period_net_change) OVER earlier)::DECIMAL(19, 4) AS period_beginning_balance,
    (sum(period_net_change) OVER earlier)::DECIMAL(19, 4) AS period_beginning_converted_balance)
FROM company_earnings
WINDOW so_far AS (ORDER BY source_relation, period_first_day),
    earlier AS (ORDER BY source_relation, period_first_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
