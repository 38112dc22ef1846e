"""headway: load, validate and analyse public-transit schedule feeds on Spark.

Raw feed tables (all-string columns plus ``feed_id``) are conformed lazily by
:class:`headway.operators.conform.Feed`; every job in :mod:`headway.jobs`
takes a session and the folder of raw tables and returns a DataFrame.
"""
