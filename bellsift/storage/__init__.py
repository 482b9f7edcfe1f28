"""Sinks: tables with idempotent writes, run logs, report sheets and the feed export."""
