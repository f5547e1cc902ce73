"""Data sources and sinks: tables, text lines, reports and working directories."""
