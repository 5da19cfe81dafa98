"""quarry: Spark-native data preparation, feature engineering and model jobs.

Every public job takes DataFrames (or a folder of Parquet tables) and returns
DataFrames, so Catalyst plans the whole pipeline and the work scales with the
cluster rather than with the driver.
"""

__version__ = "0.1.0"
