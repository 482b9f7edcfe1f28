"""Test helpers: synthetic tables, brute-force reference queries, and result comparison utilities."""
