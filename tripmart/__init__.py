"""tripmart: batch analytics for raw trip deliveries on Apache Spark.

Raw monthly trip files (bronze) are profiled, conformed to one schema,
cleaned and enriched into a trip table (silver), aggregated into hourly,
zone and monthly tables (gold), published, and used to train and score a
tip-percentage regression model.  Every step is a DataFrame-to-DataFrame
function built on Spark SQL expressions and MLlib, so the same code runs
on a laptop and on a large cluster.

Subpackages:

* ``functions``  column expressions (duration, speed, tip percent, keys)
* ``operators``  DataFrame transforms (conform, clean, aggregate, profile,
  merge, sample, model)
* ``sources``    reading deliveries and writing tables and reports
* ``plans``      the jobs, each a function of ``(spark, data_dir)``
* ``streaming``  Structured Streaming versions of ingest, gold and profile
"""

__version__ = "0.1.0"
