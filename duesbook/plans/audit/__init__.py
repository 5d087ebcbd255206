"""Audit reports on input data quality and the reconciliation outcome of every payment."""
