"""Spark jobs that build analytics datasets about popular web domains.

The package is organised by role:

* ``functions`` -- column expressions shared by every job (domain cleaning,
  suffixes, ids, list-file metadata, week numbers, HTML helpers).
* ``sources`` -- table loading, file readers and sinks (CSV, partitioned
  Parquet, numbered shards, JDBC).
* ``operators`` -- ``DataFrame -> DataFrame`` jobs: rank history, the DNSSEC
  and country census, categories, the domain registry and pricing discovery.
* ``plans`` -- runnable queries of ``(spark, tables_dir)`` that wire the stored
  tables to the operators.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
