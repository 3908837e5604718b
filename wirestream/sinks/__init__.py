"""Writers: CSV and Parquet snapshots, idempotent batch appends, live tables."""

from wirestream.sinks.live import LiveTable
from wirestream.sinks.snapshots import append_batch, write_csv_snapshot, write_parquet

__all__ = ["LiveTable", "append_batch", "write_csv_snapshot", "write_parquet"]
