"""DataFrame transformations that are independent of any specific table schema.

Every operator is designed for data skew, where a single key or value may account for a third of the
rows. Rows are partially aggregated before a shuffle, and a table is broadcast or processed in a single
task only when its size is fixed by the arguments or has been measured (see ``create_snapshot``).
"""
