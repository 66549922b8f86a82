"""Structured Streaming jobs over claim saves: the claim-state table and the flag table."""
