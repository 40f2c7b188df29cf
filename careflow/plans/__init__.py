"""Named jobs. Each job has a DataFrame-level function and a ``run_*`` function
taking ``(spark, root, ...)`` that reads the tables under ``root``."""
