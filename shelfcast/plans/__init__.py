"""Jobs and reports composed from the operators. Functions named after a job
take ``(spark, source_dir)`` and return a DataFrame."""
