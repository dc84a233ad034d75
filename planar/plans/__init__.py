"""Complete jobs: each takes a SparkSession, the folder of raw tables and parameters,
and returns the job's result as a DataFrame."""
