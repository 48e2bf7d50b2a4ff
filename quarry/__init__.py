"""quarry: sales reporting, profiling, forecasting and tabular modelling on Spark.

Every job is a plain function over DataFrames. Column names are arguments,
table paths are arguments, and the heavy work runs as Spark SQL expressions,
MLlib estimators or Arrow-batched grouped functions.

Subpackages:

* ``sources``   - reading and writing tables with declared schemas.
* ``functions`` - column expressions (money, dates, bins, text).
* ``operators`` - reusable DataFrame-to-DataFrame building blocks.
* ``plans``     - the jobs a data team runs: reports, profiles, forecasts, models.
* ``streaming`` - incremental jobs over order loads.
"""

__version__ = "0.1.0"
