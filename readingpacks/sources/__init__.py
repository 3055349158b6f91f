"""Readers for delivered files and input tables, and writers for tables, exports and packs."""
