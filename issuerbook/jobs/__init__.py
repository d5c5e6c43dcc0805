"""Job entry points. Each takes a SparkSession, a landing folder and an optional warehouse folder.

A job writes the tables it owns and returns its main result. If no warehouse folder is given,
it uses a new one under `spark.checkpoint.dir`.
"""
