"""Writers for report lines."""
