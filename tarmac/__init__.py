"""tarmac: flight-delay analytics and late-arrival prediction on Spark.

The library turns a delivered on-time feed into a clean flight table, delay
reports and a late-arrival classifier, all as DataFrame functions that run
on any Spark session.
"""

__version__ = "0.1.0"
