"""Readers for the landed feeds and lookups, and versioned table writes."""

from wicketlake.sources.feeds import Feeds, read_lookup, read_raw
from wicketlake.sources.schemas import (
    RAW_DELIVERIES,
    RAW_MATCHES,
    FIXTURES,
    MissingColumnError,
)
from wicketlake.sources.tables import (
    read_snapshot,
    shared_root,
    write_csv,
    write_snapshot,
)

__all__ = [
    "Feeds",
    "FIXTURES",
    "MissingColumnError",
    "RAW_DELIVERIES",
    "RAW_MATCHES",
    "read_lookup",
    "read_raw",
    "read_snapshot",
    "shared_root",
    "write_csv",
    "write_snapshot",
]
