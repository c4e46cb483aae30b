"""Readers and writers: raw files, CSV and JSON, named tables and versioned snapshots."""
