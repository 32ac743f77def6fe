"""houndstar: a Spark-native warehouse for daily breed snapshots.

Landed JSON payloads are validated, archived, flattened and appended to a raw
table; the raw history is cleaned into a staging relation and built into a star
schema (breed dimension, measurement fact, temperament bridge); declared data
quality checks gate publication; and ranking, distribution and audit queries
answer questions over the marts and the operational logs.

Everything is expressed with the DataFrame API so that Catalyst plans it and
the work is partitioned across the cluster.
"""

__version__ = "0.1.0"
