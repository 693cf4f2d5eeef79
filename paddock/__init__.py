"""paddock: a PySpark engine for motor-racing results and timing data.

The library turns landed results-API payloads and live-timing session tables
into typed calendar, qualifying, result and telemetry tables, keeps them
current with incremental loads, change capture and idempotent upserts, and
derives a normalised model with race-by-race championship standings.

Every table operation is a lazy DataFrame transformation; I/O sits at the
edges in ``paddock.sources`` and ``paddock.streaming``. ``paddock.jobs`` holds
one ``(spark, root)`` entry point per job, where ``root`` is the folder that
holds the landed tables.
"""

__version__ = "0.1.0"
