"""usagecast: profile and forecast namespace resource telemetry with Spark.

Every operator takes and returns DataFrames and handles all series of a
table in one Spark plan; series are identified by key columns, never by
looping over them on the driver.
"""

__version__ = "0.1.0"
