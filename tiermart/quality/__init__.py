"""Data quality checks, per-layer validation rules and failure diagnostics."""
