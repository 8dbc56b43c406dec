"""Readers and writers: stored tables, command logs and uploaded event files."""
