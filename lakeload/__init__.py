"""lakeload: load raw retail sources into analytical tables and prove they arrived intact.

Sub-packages:

* ``functions`` -- column expressions: row rules, text encoding, time arithmetic.
* ``sources`` -- scans and sinks: Parquet, CSV, JSON Lines, JDBC, HTTP, snapshots.
* ``operators`` -- table-agnostic DataFrame operators (checks, keys, typing, merges).
* ``plans`` -- the named jobs, each a function of ``(spark, root)``.
* ``streaming`` -- Structured Streaming jobs over the order event stream.
"""
