-- uses: corrected_cash_flow
SELECT source_relation, cash_flow_period AS period_first_day,
    sum(if(cash_flow_ordinal = 1, cash_converted_beginning_period, 0))::DECIMAL(19, 4) AS opening_cash,
    sum(if(cash_flow_ordinal = 1, cash_converted_ending_period, 0))::DECIMAL(19, 4) AS closing_cash,
    sum(if(cash_flow_type = 'Operating', flow, 0))::DECIMAL(19, 4) AS operating,
    sum(if(cash_flow_type = 'Investing', flow, 0))::DECIMAL(19, 4) AS investing,
    sum(if(cash_flow_type = 'Financing', flow, 0))::DECIMAL(19, 4) AS financing,
    (closing_cash - opening_cash - operating - investing - financing)::DECIMAL(19, 4) AS unexplained
FROM (SELECT *, if(account_class = 'Asset', -1, 1) * cash_converted_net_period AS flow FROM corrected_cash_flow)
GROUP BY source_relation, cash_flow_period
