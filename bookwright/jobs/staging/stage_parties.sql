SELECT source_relation, party_type, party_id::TEXT AS party_id, display_name, fully_qualified_name,
    parent_id::TEXT AS parent_id, currency_id, balance::DECIMAL(19, 4) AS balance, website, active AS is_active,
    billing_address.line_1 AS address_1, billing_address.line_2 AS address_2, billing_address.city AS city,
    billing_address.country AS country, billing_address.postal_code AS postal_code
FROM parties
WHERE is_deleted IS NOT TRUE
