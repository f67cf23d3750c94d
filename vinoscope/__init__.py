"""vinoscope: clean, profile, encode and model wine-listing tables on Spark.

The package turns raw wine listings into an evaluated price model:

* ``sources``    read listing tables and raw CSV export lines (batch).
* ``operators``  DataFrame-in, DataFrame-out building blocks: cleaning,
                 profiling, snapshots, feature encoding, scaling, splits,
                 models and metrics.
* ``functions``  column expressions shared by the operators.
* ``plans``      the end-to-end jobs; each takes ``(spark, root)`` where
                 ``root`` is the folder holding ``<table>.parquet``.
* ``streaming``  Structured Streaming versions of the ingest, cleaning,
                 histogram, snapshot and pricing jobs.

Importing the package starts no Spark session.
"""

__version__ = "0.1.0"
