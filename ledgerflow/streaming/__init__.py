"""Structured Streaming versions of the ledger stages and the daily flow snapshot."""
