"""End-to-end jobs.  Each takes ``(spark, data_dir)``, reads the named tables
under ``data_dir`` and returns a lazy DataFrame; jobs that must write do so
under a fresh run folder and return what they wrote, read back."""
