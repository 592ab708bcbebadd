"""Store footfall analytics on Spark.

Raw scanner sightings become a partitioned table of daily visits (one row
per store, device and day), and daily, weekly, monthly and campaign reports
are computed from it for all stores in one plan, with native Spark
expressions throughout.
"""

__version__ = "0.1.0"
