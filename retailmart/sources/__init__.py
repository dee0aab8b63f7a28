"""Readers with explicit schemas, and the output tables that jobs publish."""
