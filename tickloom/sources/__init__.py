"""Declared table schemas, readers and the typed table generator."""
