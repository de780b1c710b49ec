"""The bank's jobs, composed from operators: ledger, rollups, change log, marts, loads."""
