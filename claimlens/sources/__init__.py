"""Readers and writers for the claim export, stage tables and snapshot tables."""

from claimlens.sources.claims import (
    load_raw_claims,
    read_claims_csv,
    read_stage,
    read_table,
    write_stage,
)
from claimlens.sources.snapshots import latest_snapshot, write_snapshot

__all__ = [
    "latest_snapshot",
    "load_raw_claims",
    "read_claims_csv",
    "read_stage",
    "read_table",
    "write_snapshot",
    "write_stage",
]
