-- uses: signed_legs
SELECT
    md5(array_to_string([coalesce(length(part) || ':' || part, '-') FOR part IN [
        transaction_id, source_relation, transaction_index::TEXT, account_id, transaction_type, transaction_source
    ]], '')) AS unique_id,
    * EXCLUDE (converted_amount, multiplier, adjusted_balance),
    (sum(adjusted_amount) OVER so_far)::DECIMAL(19, 4) AS running_balance,
    (sum(adjusted_converted_amount) OVER so_far)::DECIMAL(19, 4) AS running_converted_balance
FROM signed_legs
WINDOW so_far AS (
    PARTITION BY source_relation, account_id, class_id
    ORDER BY transaction_date, transaction_id, transaction_index, transaction_source, transaction_type,
        adjusted_amount, adjusted_converted_amount
    ROWS UNBOUNDED PRECEDING)
