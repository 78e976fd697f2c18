"""Structured Streaming jobs: checkpointed ledger appends and live reports over line streams."""
