-- uses: common_legs, post_invoices, post_card_payments, post_sales_tax, post_purchase_tax, post_journal_tax
SELECT * FROM common_legs
UNION ALL SELECT * FROM post_invoices
UNION ALL SELECT * FROM post_card_payments
UNION ALL SELECT * FROM post_sales_tax
UNION ALL SELECT * FROM post_purchase_tax
UNION ALL SELECT * FROM post_journal_tax
