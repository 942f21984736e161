"""Reports, checks and jobs, organized by business area.

In each area, `queries` contains the entry points, which take a SparkSession and a data directory and publish any
output that must be persisted. The other modules contain DataFrame transformations.
"""
