"""textscreen: screen chat messages against a blocklist and report on moderation, on Spark.

The package is organised as:

* ``sources``    - table readers with explicit schemas, broker payload decoding and publishing.
* ``functions``  - column expressions: message keys, tokens, hashes, rates, UTC buckets.
* ``operators``  - DataFrame-to-DataFrame building blocks: exact and similarity matching,
                   Bloom filters, attribution, ranking, moderator actions, clustering.
* ``plans``      - the named jobs (one function per query) built from the operators.
* ``streaming``  - Structured Streaming jobs that reuse the same operators.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
