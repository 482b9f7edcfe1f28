"""Structured Streaming jobs for the screens. Results are independent of batch boundaries and restarts.

Reads scale with the batch size, not the data accumulated that day. Running totals and latest rows are kept in
Spark's RocksDB state store, which emits only the keys a batch updates. Seen trades and earlier buys are stored
in key-clustered tables, where each batch looks up its own keys. Late rows are dropped only when a job's rules
require it, and running jobs never compact tables that have other readers.
"""
