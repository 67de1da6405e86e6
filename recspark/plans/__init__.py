"""Named jobs: each composes operators over the raw feeds of a data folder.

Every job function takes ``(spark, data_dir)`` plus keyword parameters and
returns a DataFrame; jobs that publish tables write them under the lake root
of the session (see ``recspark.session.lake_dir``).
"""
