"""Generic DataFrame operators: deduplication, scoring, checks, ranking, projections, ordered scans and rate limiting."""
