-- uses: live_documents, applied_payments
-- The values whose quantiles approx_days_to_pay estimates.
SELECT source_relation, txn_type, paid_on - transaction_date AS days
FROM live_documents JOIN applied_payments USING (source_relation, txn_type, txn_id)
WHERE (txn_type, payment_type) IN (('invoice', 'payment'), ('bill', 'bill_payment')) AND days IS NOT NULL
