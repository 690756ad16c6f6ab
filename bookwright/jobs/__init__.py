"""Built-in jobs. Each is a function that takes a SparkSession and a source and returns a DataFrame.

``source`` is a ``Source`` or the directory of the raw Parquet tables. A job with an ``output`` parameter
publishes its tables to the warehouse at that location, or to scratch space if it is None, and
returns the stored data. Dates default to the run time; ``bookwright.close`` pins them to a year end.

Each job's ``.sql`` file is a reference implementation in plain DuckDB SQL that the tests compare the job against.
"""
