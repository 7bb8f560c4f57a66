"""Reading raw extracts, loading bronze, exporting CSV and repairing shifted columns."""
