"""Order analytics for a web shop as PySpark DataFrame jobs.

``shoplake.sources.tables.load(spark, folder)`` opens a stored shop;
``shoplake.catalog.JOBS`` maps every job name to a function of
``(spark, folder)``.
"""
