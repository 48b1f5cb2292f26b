"""Batch and streaming news headline analytics on Apache Spark.

``functions``  column expressions: tokens, entities, hosts, dates, ratings, JSON
``operators``  DataFrame transformations
``models``     encoders, classifiers and taggers, with their training and evaluation
``sources``    tables, topics, CSV files and the shared workspace
``streaming``  restartable source-to-sink streaming jobs
``jobs``       source-to-sink batch jobs
``plans``      named queries over a directory of the service's tables

Importing the package does not start a Spark session or perform file I/O.
"""

__version__ = "0.1.0"
