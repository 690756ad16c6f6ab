-- uses: corrected_account_months
WITH months AS (
    SELECT source_relation, period_first_day,
        make_date(year(period_first_day - INTERVAL 3 MONTH), 4, 1) AS fiscal_year_start,
        sum(profit_sign * period_net_change)::DECIMAL(19, 4) AS net_income,
        sum(profit_sign * period_net_converted_change)::DECIMAL(19, 4) AS converted_net_income,
        sum(if(is_retained, period_ending_balance, 0)) AS booked,
        sum(if(is_retained, period_ending_converted_balance, 0)) AS converted_booked
    FROM (
        SELECT *, CASE account_class WHEN 'Revenue' THEN 1 WHEN 'Expense' THEN -1 ELSE 0 END AS profit_sign,
            account_class = 'Equity' AND account_sub_type = 'RetainedEarnings' AS is_retained
        FROM corrected_account_months
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (booked, converted_booked), (sum(net_income) OVER in_year)::DECIMAL(19, 4) AS current_year_earnings,
    (sum(net_income) OVER ever - current_year_earnings)::DECIMAL(19, 4) AS prior_years_earnings,
    (prior_years_earnings + booked)::DECIMAL(19, 4) AS retained_earnings,
    (sum(converted_net_income) OVER in_year)::DECIMAL(19, 4) AS converted_current_year_earnings,
    (sum(converted_net_income) OVER ever - converted_current_year_earnings)::DECIMAL(19, 4)
        AS converted_prior_years_earnings,
    (converted_prior_years_earnings + converted_booked)::DECIMAL(19, 4) AS converted_retained_earnings
FROM months
WINDOW in_year AS (PARTITION BY source_relation, fiscal_year_start ORDER BY period_first_day),
    ever AS (PARTITION BY source_relation ORDER BY period_first_day)
