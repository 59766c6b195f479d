"""stationlab: weather-station observation analytics on Spark.

Raw airport weather reports (METAR/ASOS lines) are parsed, de-duplicated
into three keyed layouts and answered with three families of jobs:

* station history: monthly and seasonal statistics of one indicator;
* hourly maps: ordinary kriging of one indicator onto a regular grid;
* weather regimes: k-means over observations, then a regime per location
  and month.

Every public operator is a ``DataFrame -> DataFrame`` function; nothing runs
at import time.  Functions in :mod:`stationlab.jobs` take ``(spark,
tables_dir)`` and read the Parquet tables of a folder.
"""

__version__ = "0.1.0"
