"""Clean membership records and reconcile fee payments on Apache Spark.

``functions`` provides column expressions, ``operators`` DataFrame transformations, and ``sources`` readers and writers.
``plans`` composes them into batch jobs, and ``streaming`` into jobs that keep their outputs up to date.
"""

__version__ = "0.1.0"
