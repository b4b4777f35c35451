"""Query-level jobs. Each takes ``(spark, data_dir)``, reads the tables it
needs from ``data_dir`` and returns a DataFrame; jobs that store results
write them below the session's store root (see ``usagecast.session``)."""
