"""Query plans: the star-schema models, dashboards, the check suite, audits, ingest, builds and operations queries."""
