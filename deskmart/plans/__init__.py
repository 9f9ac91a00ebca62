"""Reports and checks. Each takes a SparkSession and warehouse location and returns a DataFrame."""
