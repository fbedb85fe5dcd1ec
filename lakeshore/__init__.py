"""lakeshore: load staged weather CSV files into keyed lake tables with Spark.

The package turns a landing zone of staged CSV files into upserted lake tables,
publishes them by name, shreds JSON documents into typed rows and answers the
operational and analytical questions a data team asks of such a lake. All work
is expressed with the DataFrame, Spark SQL and Structured Streaming APIs.
"""

__all__ = ["session"]
