"""Management reports built on the ledger and source documents."""
