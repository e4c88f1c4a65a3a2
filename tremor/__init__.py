"""tremor: seismic event catalog analytics on Apache Spark.

The library cleans raw catalog exports into a typed event catalog, finds
earthquakes by time, magnitude and great-circle distance, ranks the most
active places, estimates the Poisson chance of an earthquake near a point,
and fits, checks and applies a linear model of magnitude. Every job is a
composition of DataFrame operations, so Catalyst plans it and the work is
spread over the cluster.

Layout:

* ``tremor.functions``  column expressions (parsing, geodesy, text, hashing)
* ``tremor.sources``    readers and writers of raw exports, lines and tables
* ``tremor.operators``  DataFrame -> DataFrame building blocks
* ``tremor.plans``      end-to-end jobs that read a folder of tables
* ``tremor.streaming``  Structured Streaming versions of the ingest and reports
"""

__version__ = "0.1.0"
