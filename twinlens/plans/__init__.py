"""End-to-end jobs.  Each takes a SparkSession and a folder of input tables."""
