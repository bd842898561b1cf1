"""sparkmill: DataFrame operators and analysis jobs on Apache Spark.

The library turns a set of analysis workflows -- health-plan claims preparation
and reporting, missing-data profiling, process mining over care event logs,
resampling tests for categorical data, grouped regression, tree models and
weekly demand forecasting -- into Spark jobs.  Every operator takes and returns
Spark DataFrames, works on many groups at once through ``by`` arguments, and
keeps the heavy work inside Spark SQL, MLlib or grouped Arrow functions.
"""

__version__ = "0.1.0"
