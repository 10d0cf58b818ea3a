"""fleetscope: vehicle position analytics on Apache Spark.

Clean raw simulator traces into per-sample positions, select samples by
vehicle type, time span and rectangle, and report speed statistics and the
vehicles above a speed, as lazy DataFrame plans that Catalyst optimises.
"""

__version__ = "0.1.0"
