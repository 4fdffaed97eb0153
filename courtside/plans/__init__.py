"""Named jobs. Each takes a session and the folder holding the input tables, runs the
operators of its domain and returns the result DataFrame. Parameters have defaults so
every job also runs as ``job(spark, folder)``."""
