"""Sales reports. Each takes a SparkSession and a data directory, and returns a DataFrame.

The directory is either a warehouse or contains the raw tables as Parquet. Unless stated otherwise,
reports cover the lines of shipped orders, do not deduplicate lines, and give amounts in USD.
"""
