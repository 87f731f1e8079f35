"""citystream: city telemetry analytics on Apache Spark.

Batch and streaming jobs over bus positions, traffic signals, air-quality
sensors, zone AQI readings, smart meters, broker records and consumer-group
offsets.  Every job is a function of DataFrames built from Spark SQL
expressions, so Catalyst plans it and the same code serves a laptop session
and a large cluster.

Layout:

* ``functions``  column expressions (time buckets, haversine, AQI bands, texts)
* ``sources``    table, file and broker readers, record decoders and sinks
* ``operators``  DataFrame -> DataFrame jobs, one module per domain
* ``plans``      named queries that read a folder of tables and run a job
* ``streaming``  checkpointed Structured Streaming jobs
"""

__version__ = "0.1.0"
