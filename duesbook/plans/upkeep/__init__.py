"""Incremental updates to the stored register, ledger and result. Batches are idempotent and safe to restart."""
