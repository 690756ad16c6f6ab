-- uses: settled_documents
SELECT * FROM settled_documents WHERE transaction_type = 'bill'
