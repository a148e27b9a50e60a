"""Structured Streaming versions of ledger ingest, monthly income, settlement and reminders."""
