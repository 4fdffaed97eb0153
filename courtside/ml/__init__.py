"""Models built on ``pyspark.ml``: frequent item sets, k-means, classifiers, factors."""
