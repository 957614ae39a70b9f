"""flightlegs: airline reservation analytics on Spark.

Raw booking events (JSON lines) and airport files (headerless CSV) are cleaned
into typed tables with reject outputs, expanded into one fact row per passenger
per flight leg, and analysed with DataFrame and Structured Streaming jobs.

Subpackages:

* ``functions`` -- column expressions (timestamp checks, calendar, geography).
* ``sources``   -- reading the raw and loaded tables, selecting feed files.
* ``operators`` -- DataFrame -> DataFrame building blocks (cleaning, latest
  status, report, graph and sketch operators).
* ``plans``     -- complete jobs taking ``(spark, folder)``; they read the three
  input tables from ``folder`` and return a DataFrame.
* ``streaming`` -- Structured Streaming versions of the loads and monitors.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
