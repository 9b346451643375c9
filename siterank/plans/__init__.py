"""Composed jobs.  Every public function of (spark, data_dir) here is a query:
it reads the raw tables under ``data_dir`` and returns a DataFrame."""
