"""Readers for stored report tables and raw feed files."""
