"""beatwise: Spark jobs for street-level crime feeds.

Merges monthly street and outcome feeds into one table with one row per
crime, opens it to SQL, and builds reports, data-quality checks, time series,
spatial, text and streaming jobs on top of it. Everything runs as Spark
DataFrame plans; see README.md for the job list.
"""

__version__ = "0.1.0"
