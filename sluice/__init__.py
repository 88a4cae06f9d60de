"""sluice: multi-format batch ETL on Spark.

The package moves data between delimited text, CSV, JSON, Parquet, Avro, XML,
JDBC and catalog tables; filters, routes, joins, unions and aggregates it;
cleans strings and dates; and flattens nested JSON, XML and delimiter-packed
fields into plain tables. Every job is a DataFrame plan that Spark optimises
and runs across the cluster.

Layout:
    sources    readers and writers for files, payload columns, JDBC, catalog
    functions  column expressions (text parts, strict dates, decimal sums)
    operators  DataFrame -> DataFrame building blocks (routing, row index,
               positional join, explode, flatten, unpivot)
    plans      the end-to-end jobs, one function per job
    streaming  restartable Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
