"""Scans, sources and sinks: landed CSV, stored tables, extracts and exports."""
