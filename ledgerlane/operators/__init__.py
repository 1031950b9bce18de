"""DataFrame -> DataFrame operators on transfers: totals, windows, ingest, lateness."""
