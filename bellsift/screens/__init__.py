"""Screening rules that select and rank the symbols for each day's reports."""
