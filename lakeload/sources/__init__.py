"""Scans and sinks: snapshots with atomic replacement, CSV, JSON Lines, JDBC and HTTP."""
