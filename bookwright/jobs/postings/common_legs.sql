-- The legs that are the same in every build.
-- uses: post_bills, post_bill_payments, post_credit_memos, post_deposits, post_journal_entries
-- uses: post_payments, post_purchases, post_refund_receipts, post_sales_receipts, post_transfers
-- uses: post_vendor_credits
SELECT * FROM post_bills
UNION ALL SELECT * FROM post_bill_payments
UNION ALL SELECT * FROM post_credit_memos
UNION ALL SELECT * FROM post_deposits
UNION ALL SELECT * FROM post_journal_entries
UNION ALL SELECT * FROM post_payments
UNION ALL SELECT * FROM post_purchases
UNION ALL SELECT * FROM post_refund_receipts
UNION ALL SELECT * FROM post_sales_receipts
UNION ALL SELECT * FROM post_transfers
UNION ALL SELECT * FROM post_vendor_credits
