"""kinsight: Spark jobs over web-visit logs and a maternal family register.

The visit half answers questions about who looked at which page and for how
long; the family half answers kinship questions (mother, grandmother, cousins,
ancestry) and ranks root ancestors by their descendants.  Every job is a plain
DataFrame plan made of Spark built-ins, so Catalyst prunes columns, pushes
filters into the Parquet scans and plans partial aggregation and joins.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
