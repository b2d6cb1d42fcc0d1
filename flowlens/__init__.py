"""flowlens: classify network flows at scale with Spark.

The library reads flow tables and message topics under declared schema
documents, encodes and decodes flow messages, trains and cross-validates
tree classifiers with Spark ML, scores batches and live streams with a
saved model, and reports confusion counts, quality metrics, curves and
feature importances as DataFrames.

Layout:

* ``sources``    tables, schema documents, message topics
* ``functions``  column expressions: key hash, CSV/JSON codecs, checks
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      whole jobs over a folder of tables, ``(spark, data_dir)``
* ``streaming``  Structured Streaming jobs
"""

__version__ = "0.2.0"
