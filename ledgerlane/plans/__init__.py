"""End-to-end jobs: read, validate, total, format and write."""
