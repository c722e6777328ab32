"""Common lookup queries on the core tables.

Each lookup is a pushed-down filter or a semi-join on the requested keys. The keys can be a DataFrame
of any size: Spark broadcasts it only when it is small, and otherwise splits skewed partitions.
"""
