"""Campsite booking analytics on Spark.

The package turns flat rental-line exports and a normalised booking database into validated
operational tables, a star-schema warehouse and a set of operational and revenue reports. Every
job is a DataFrame transformation, so Catalyst plans it and it runs unchanged from a laptop to a
large cluster.

Layout:

* ``functions`` - shared column expressions (dates, money, labels, key text).
* ``sources``   - table readers, the delivered-text parser and all-or-nothing writers.
* ``operators`` - generic DataFrame-to-DataFrame steps: normalisation, checks, warehouse
  building, reports, occupancy, identity clusters, estimates and physical layouts.
* ``plans``     - jobs that read a folder of tables and run one end-to-end query each.
* ``streaming`` - Structured Streaming jobs over delivered export files.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "model", "session"]
