"""Ready-to-run jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the three raw inputs as Parquet tables: ``geo_messages``
(the topic as a consumer reads it), ``app_users`` (the user export) and
``zone_features`` (one GeoJSON feature per row, with its file position).
"""
