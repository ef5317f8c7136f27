"""Ready-to-run plans over a directory of input tables.

Every plan takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` contains the tables
described by ``tillwatch.sources.tables.InputTables``. Plans that write output use a new directory
under ``spark.checkpoint.dir`` and log its path; to work on a persistent store, run the jobs
directly or use the CLI.

Each ``*_sql`` module holds the equivalent single-node DuckDB queries for its plan module, which
the tests use as the reference implementation.
"""
