"""courtside: clickstream, user-preference, stream and comment analytics on Spark.

Every job is a plain function from DataFrames (or a session and a table folder)
to a DataFrame, built from Spark SQL expressions so Catalyst can push filters
down, prune columns and plan partial aggregation.
"""

__version__ = "0.1.0"
