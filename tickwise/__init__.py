"""tickwise: Spark-native analytics over daily stock-price history.

Every public function takes and returns DataFrames (or writes them), so the
work runs as Spark jobs that Catalyst plans and the cluster executes.  The
modules are:

* ``tickwise.sources``   reading and writing tables, CSV lines and reports
* ``tickwise.functions`` column expressions shared by the operators
* ``tickwise.operators`` cleaning, joins, aggregates, profiling, ingestion,
  merging and model fitting, each a DataFrame -> DataFrame step
* ``tickwise.plans``     the end-to-end reports built from those steps
* ``tickwise.streaming`` Structured Streaming jobs over the live bar feed
* ``tickwise.queries``   every report as a function of (spark, tables folder)
* ``tickwise.jobs``      command-line batch entry points
"""

__version__ = "0.1.0"
