"""ledgerline: order-event analytics on Apache Spark.

Bronze order events are cleaned into silver, aggregated into gold, used to
train an hourly volume forecaster and an anomaly detector, and reported on
through operational queries over the run log and lineage tables.  Every
operator is a function from DataFrames to a DataFrame; jobs that read tables
take their paths as arguments.
"""

__version__ = "0.1.0"
