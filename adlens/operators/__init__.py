"""DataFrame operators: reports, lookups, tagging, location and graph jobs."""
