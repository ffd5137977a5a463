"""End-to-end jobs, reports and table-level entry points."""
