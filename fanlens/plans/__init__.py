"""Ready-made jobs, each a function of ``(spark, tables_dir)``.

``detection`` runs the detectors over the stored readings, ``charts`` the saved
charts, metrics and reports, ``usage`` the usage reports and column imports,
``ingest`` the batch decoding jobs, ``streams`` the streaming pipeline and
``exports`` the result exports, saved tables and SQL access. Where plain SQL
can state a job's result, the SQL sits beside the job as a constant.
"""
