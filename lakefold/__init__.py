"""lakefold: change-data-capture on Spark.

Turns raw table snapshots and insert/update/delete change logs, as a
replication service lands them, into current-state tables.  Everything is
expressed with DataFrames, Spark SQL and Structured Streaming so that
Catalyst plans the work and it scales out with the cluster.
"""

__version__ = "0.1.0"
