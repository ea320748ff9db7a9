"""Streaming jobs that incrementally update lake tables and converge to the same results as their batch equivalents.

No watermarks are used, so late data is never dropped. State is never evicted and is therefore kept on disk in RocksDB.
"""
