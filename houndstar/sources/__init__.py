"""Input tables, landed payloads, the fetch archive and tables written exactly once."""
