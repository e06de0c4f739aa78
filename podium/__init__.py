"""Table curation, profiling and exploration on Apache Spark.

The library turns raw athlete-entry feeds and their lookups into an analysis
table and runs data-quality profiles, grouped reports, statistical tests and
streaming variants over it. Every operator is a function from DataFrame to
DataFrame built on Spark's own expressions, so Catalyst plans the work and it
scales with the cluster.
"""

__version__ = "0.1.0"
