-- uses: common_legs, post_invoices_corrected, post_current_card_payments, post_sales_tax, post_purchase_tax_once
-- uses: post_journal_tax
SELECT * FROM common_legs
UNION ALL SELECT * FROM post_invoices_corrected
UNION ALL SELECT * FROM post_current_card_payments
UNION ALL SELECT * FROM post_sales_tax
UNION ALL SELECT * FROM post_purchase_tax_once
UNION ALL SELECT * FROM post_journal_tax
