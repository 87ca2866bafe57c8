"""finlake: lending, payment and player-money analytics on Apache Spark.

Subpackages:

- ``functions``: column expressions (amount parsing, labels, digests, calendar helpers)
- ``sources``: readers and writers of landed records, fact tables and exports
- ``operators``: DataFrame-to-DataFrame building blocks, shared by batch and streaming
- ``plans``: queries and jobs over the tables under a root folder
- ``streaming``: Structured Streaming loads and merges
"""

__version__ = "0.1.0"
