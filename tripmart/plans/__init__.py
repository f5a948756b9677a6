"""Jobs over a data folder, each a function of ``(spark, data_dir)``.

``data_dir`` holds the ``trip_records``, ``trip_resend`` and
``taxi_zones`` tables.  Jobs that store tables write them below the
session's shared folder (``spark.checkpoint.dir``), each run in a new
sub-folder.  Every job returns a DataFrame; most are lazy, and those that
write return what they read back from storage.
"""
