"""Idempotent batch jobs that maintain tables. Each can be interrupted and rerun without data loss or duplicates."""
