"""Named jobs.  Each takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame; jobs that produce tables also write them under
the session's work root (see ``recordflow.runtime``)."""
