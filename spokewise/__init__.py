"""Bike-share trip and weather analytics on Apache Spark.

Throughout the package, ``trips`` are raw exported rows, and ``rides`` are the trips that passed
cleaning, together with their derived features.
"""

__version__ = "0.1.0"
