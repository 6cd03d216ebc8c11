"""gapwatch: access-log gap detection and the data work around it, on Spark.

The library parses web access logs, measures the time between consecutive
requests of each client within a log file, and keeps a cumulative list of the
client addresses whose gaps cross a threshold, as a batch job or a restartable
stream.  Around that core it provides the loading work such a job needs: file,
JDBC and topic sources and sinks, JSON message packing and decoding, consumer
offset tracking, and audited loads into partitioned catalog tables.

Everything is expressed with DataFrames, Spark SQL and Structured Streaming;
no request data is gathered on the Spark driver.
"""

__version__ = "0.1.0"
