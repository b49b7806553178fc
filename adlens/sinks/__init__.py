"""Writers for reports, lookups and profiles."""
