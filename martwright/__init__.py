"""martwright: retail and trip-data marts as Spark DataFrame jobs.

The library finds dataset links in stored web pages, loads trip files and SQL
row dumps, cleans and tags trips by weekday, stores them in run-partitioned
tables laid out for fast lookups, and computes shop and trip data marts.
Every operator is a function from DataFrames to a DataFrame, so Catalyst
plans each job as a whole.
"""

__version__ = "0.1.0"
