"""scorekit: churn scoring, run evaluation and web-page processing on Spark.

The package is organised by layer:

- ``sources``   read raw tables (customer exports, stored HTTP responses).
- ``functions`` column expressions (token parsing, Unicode trimming, IP ranges, HTML).
- ``operators`` DataFrame -> DataFrame building blocks (splits, features, metrics, ...).
- ``plans``     whole jobs over a folder of tables, one function per job.
- ``streaming`` the incremental versions of jobs, with checkpointed progress.
"""

__version__ = "0.1.0"
