"""cadenza: sales and customer analytics for an online music store, on Spark.

Every analysis is a function ``analysis(spark, path, **params)`` that reads the
store tables found under ``path`` and returns a DataFrame built from Spark's own
operators.  Models, jobs and iterative analyses run Spark jobs when called.
"""

__version__ = "0.1.0"
