"""The jobs: shop reports, log analysis and the change-data-capture lake.

Modules named ``*_jobs`` hold entry points of the form ``job(spark, root)``: they read the lake's
tables under ``root`` and return a DataFrame. The other modules hold the DataFrame-level logic.
"""
