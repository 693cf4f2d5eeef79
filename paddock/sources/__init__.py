"""Readers and writers at the edges of the plans: landed tables, payloads,
CSV snapshots, staging tables and the warehouse."""
