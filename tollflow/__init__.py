"""Toll-road traffic analytics on Apache Spark.

Transits are loaded from a toll system's log or from CSV files into a raw table, rolled up per route
and minute, and turned into rolling series of vehicles per hour and travel time.
"""

__version__ = "0.1.0"
