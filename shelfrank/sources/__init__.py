"""Readers and writers for input tables, delivered files, persisted tables and exports."""
