"""Incremental versions of the reports over feeds that arrive as files."""
