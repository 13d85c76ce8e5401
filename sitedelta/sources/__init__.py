"""Readers and writers for logs, metric tables, reports, workbooks and incremental tables."""
