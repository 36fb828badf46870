"""Utility-billing analytics for an industrial estate, on Spark.

The package turns raw tenant and bill report exports into a validated star
schema (date, tenant and unit dimensions plus one bill fact), a pre-joined
dashboard table and a set of summaries.  Every step is a DataFrame-to-DataFrame
function, so the same code runs on a laptop and on a large cluster.

Sub-packages:

* ``functions`` - column expressions (number and date parsing, text rules).
* ``sources``   - readers and writers for the export formats and JDBC.
* ``operators`` - cleaning, pricing, dimension building, summaries, checks.
* ``plans``     - whole runs: warehouse reload, quarantine, restartable loads.
* ``streaming`` - Structured Streaming versions of the bill ingest.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
