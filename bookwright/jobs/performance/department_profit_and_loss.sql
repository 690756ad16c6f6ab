-- uses: corrected_signed_legs, stage_parties
SELECT leg.source_relation, department_id, d.fully_qualified_name AS department_name, period_first_day,
    coalesce(sum(adjusted_converted_amount) FILTER (account_class = 'Revenue'), 0)::DECIMAL(19, 4) AS revenue,
    coalesce(sum(adjusted_converted_amount) FILTER (account_class = 'Expense'), 0)::DECIMAL(19, 4) AS expenses,
    (revenue - expenses)::DECIMAL(19, 4) AS net_income
FROM corrected_signed_legs leg
LEFT JOIN stage_parties d
    ON d.source_relation = leg.source_relation AND d.party_type = 'department' AND d.party_id = leg.department_id
WHERE account_class IN ('Revenue', 'Expense') AND transaction_date IS NOT NULL
GROUP BY 1, 2, 3, 4
