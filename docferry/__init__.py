"""Incremental ingestion and cataloguing of documents on Apache Spark.

docferry lists a remote folder tree, stages new items, copies them to an object store, and then
registers, files and queues each document for the account that owns its path.
"""

__version__ = "0.2.0"
