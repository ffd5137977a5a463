"""Readers and writers for archive tables, text folders and job output."""
