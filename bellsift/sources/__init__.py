"""Parse landed pages and raw cells into typed rows, recording a reason for every rejected record."""
