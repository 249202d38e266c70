"""I/O utilities: Parquet tables, strict CSV, shared scratch space and restartable output."""
