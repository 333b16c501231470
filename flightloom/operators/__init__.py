"""Reusable DataFrame transformations, parameterized by column name and independent of the flight schema.

No operator forces a broadcast join. Spark broadcasts a join side when its measured size is below
`spark.sql.autoBroadcastJoinThreshold`; otherwise it shuffles, and adaptive execution splits skewed partitions.
"""
