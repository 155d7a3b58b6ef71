"""Trip analytics on Spark.

Loads monthly taxi and for-hire trip files, merges them into fingerprinted
landing tables so that a repeated load adds nothing, builds a star schema
(staged feeds, a deduplicated trip fact, zone and vendor dimensions, a monthly
revenue mart), runs the declared data tests and answers trip, tip and revenue
questions. Everything is expressed with the DataFrame, SQL and Structured
Streaming APIs so that Catalyst plans the work and it scales with the cluster.
"""

__all__ = ["functions", "operators", "plans", "schemas", "session", "sources", "streaming"]
