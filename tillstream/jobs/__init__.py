"""Batch jobs that write tables. All of them can be rerun without creating duplicate rows."""
