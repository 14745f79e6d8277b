"""Sources and sinks: CSV files, CSV lines, JDBC tables and the versioned table store."""


def read_table(spark, folder: str, name: str):
    """A stored input table ``<folder>/<name>.parquet`` with its names, order and types."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


__all__ = [
    
     "read_table",
]
