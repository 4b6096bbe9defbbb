"""Schemas, source readers and the warehouse store."""
