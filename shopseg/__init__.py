"""shopseg: product-catalogue segmentation on Apache Spark.

The package cleans raw listing exports, decodes keyed listing messages into an
ordered arrival log, cuts cumulative snapshots, prepares and standardises
numeric features, clusters listings with a distributed k-means, scores
listings with saved models and labels them with fixed threshold rules.

Layout:

* ``shopseg.functions``  column expressions (parsers, labels, message codecs)
* ``shopseg.sources``    readers and writers (tables, CSV, JSON, topic, models)
* ``shopseg.operators``  DataFrame -> DataFrame building blocks
* ``shopseg.streaming``  Structured Streaming jobs over the listing topic
* ``shopseg.plans``      the named jobs, each ``job(spark, tables_dir)``
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
