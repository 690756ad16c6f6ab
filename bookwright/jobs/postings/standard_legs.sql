-- uses: common_legs, post_invoices
SELECT * FROM common_legs
UNION ALL SELECT * FROM post_invoices
