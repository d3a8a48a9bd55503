"""Double-entry bookkeeping analytics on Apache Spark, for one set of books or millions."""

__version__ = "0.1.0"
