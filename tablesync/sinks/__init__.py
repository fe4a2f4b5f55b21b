"""Sinks: appends, staged reloads, partitioned writes, schema evolution and retention."""

from tablesync.sinks.target import (
    RefusedWrite,
    Target,
    append,
    drop_partitions,
    expire,
    partition_column,
    partition_values,
    read_target,
    reload,
    replace_span,
    watermark,
    write_clustered,
)

__all__ = [
    "RefusedWrite",
    "Target",
    "append",
    "drop_partitions",
    "expire",
    "partition_column",
    "partition_values",
    "read_target",
    "reload",
    "replace_span",
    "watermark",
    "write_clustered",
]
