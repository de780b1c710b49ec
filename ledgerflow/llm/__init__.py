"""Operators that prepare text for language-model training: filters, scans, joins, formats."""
