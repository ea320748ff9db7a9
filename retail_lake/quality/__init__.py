"""Data quality checks: source profiling, audits of rejected rows and validation of the clean tables."""
