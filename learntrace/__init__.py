"""learntrace: Spark-native data pipeline for learner interaction logs.

The package turns a log of students answering questions into cleaned tables,
bundle timing features, question statistics, leakage-safe temporal splits,
fixed-length training windows, point-in-time evaluation contexts, pair tables
for attention-style features, fitted next-answer models and exact metrics.

Layout:

* ``sources``   -- typed readers, validation with quarantine, table writers.
* ``functions`` -- ``Column`` helpers (time buckets, hashing, array helpers).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks.
* ``plans``     -- whole jobs that read tables from a folder and return results.
* ``streaming`` -- Structured Streaming versions of ingest and running features.
"""

__version__ = "0.1.0"
