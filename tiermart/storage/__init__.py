"""Storage for published data: Parquet directories and the ledger recording which are committed."""
