"""Marketplace review analytics on Spark.

Turns saved marketplace feeds (product reviews, store listings and seller
reviews) into seller insights for every product and every store in one job:
seller comparisons, rating mixes, calendar profiles, frequent words, ranked
products and summariser prompts.

Layout:

* ``functions``  – column expressions (dates, rounding, URLs, votes, text rules)
* ``sources``    – table readers, feed page parsing, snapshots and sinks
* ``operators``  – DataFrame-to-DataFrame building blocks
* ``plans``      – jobs that read a folder of tables and return one result
* ``streaming``  – Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
