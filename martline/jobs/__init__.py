"""Runnable jobs: each reads the input tables of one folder and returns its result.

Every job has the signature ``job(spark, folder, **parameters) -> DataFrame``;
parameters default to the values the job is normally run with.
"""
