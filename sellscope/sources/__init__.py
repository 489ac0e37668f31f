"""Readers and writers: raw tables with explicit schemas, the processed CSV dialect, workbook extracts."""
