"""Data sources and storage: CSV files, landing files, snapshots and the lake."""
