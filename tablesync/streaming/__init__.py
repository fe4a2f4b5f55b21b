"""Structured Streaming jobs: change-capture replication and archiving, metric rollups and incidents."""

from tablesync.streaming.cdc import archive, replicate
from tablesync.streaming.metrics import close_incidents, close_rollup, detect_incidents, rollup

__all__ = ["archive", "close_incidents", "close_rollup", "detect_incidents", "replicate", "rollup"]
