"""martline: a Spark-native dimensional sales and finance warehouse.

Sources read databases and files (whole or incrementally) and stamp provenance;
operators clean, derive, deduplicate, version and check rows; plans compose them
into the sales and revenue facts, the dimensions and the marts; streaming keeps
raw tables and current-state tables up to date from arriving files.

Every operator is a function from DataFrames to a DataFrame built on Spark's
public API, so Catalyst plans, prunes and pushes down the whole chain.
"""

__version__ = "0.1.0"
