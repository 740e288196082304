"""farspark: distance-based outliers, k-center clustering and frequent items on Spark.

The package is a set of functions from DataFrame to DataFrame:

* ``sources``   read point files, typed points, catalogs and item delivery logs;
* ``functions`` column expressions shared by the operators (geometry, parsing, hashing);
* ``operators`` the grid estimate, exact neighbour counts, farthest-first traversal
  and the frequent-items summaries, all keyed by an arbitrary set of group columns;
* ``streaming`` Structured Streaming jobs over the item delivery log;
* ``plans``     whole jobs that read a folder of tables and return result DataFrames.
"""

__version__ = "0.1.0"
