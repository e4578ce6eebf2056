"""Readers and writers for input tables, edge-list text files, and result tables that persist across restarts."""
