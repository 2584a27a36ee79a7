"""quipu: credit-risk analytics for micro-loan portfolios on Apache Spark.

The package cleans and profiles loan tables, attaches regional case and
temperature factors, scores applications with a Mamdani fuzzy rule base,
trains a gradient-boosted classifier, combines both into low / medium / high
risk decisions and tracks real outcomes to signal when retraining is due.

Layout:

* ``functions``  - column-expression building blocks (clipping, parsing, fuzzy terms)
* ``sources``    - readers and writers for the service's tables and files
* ``operators``  - DataFrame -> DataFrame transformations
* ``plans``      - named jobs that take ``(spark, data_dir)`` and return a DataFrame
* ``streaming``  - Structured Streaming versions of the scoring and feedback jobs
"""

__version__ = "0.1.0"
