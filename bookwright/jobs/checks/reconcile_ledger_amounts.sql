-- uses: signed_legs, corrected_signed_legs
WITH sums AS (
    SELECT build, source_relation, transaction_source, transaction_id,
        coalesce(sum(adjusted_amount), 0)::DECIMAL(19, 4) AS plain,
        coalesce(sum(adjusted_converted_amount), 0)::DECIMAL(19, 4) AS converted
    FROM (SELECT 'prod' AS build, * FROM signed_legs UNION ALL SELECT 'dev', * FROM corrected_signed_legs)
    WHERE account_type <> 'Bank'
    GROUP BY ALL
)
SELECT source_relation, transaction_source, transaction_id, p.plain AS prod_amount, d.plain AS dev_amount,
    p.converted AS prod_converted_amount, d.converted AS dev_converted_amount
FROM (FROM sums WHERE build = 'prod') p
FULL JOIN (FROM sums WHERE build = 'dev') d USING (source_relation, transaction_source, transaction_id)
WHERE coalesce(abs(p.plain - d.plain) >= 0.01 OR abs(p.converted - d.converted) >= 0.01, true)
