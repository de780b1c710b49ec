"""Declared source schemas, readers and the storage layer that writes stored tables."""
