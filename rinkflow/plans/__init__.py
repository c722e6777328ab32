"""Spark jobs. Each module defines DataFrame transforms and jobs taking `(spark, data_dir, ...)`."""
