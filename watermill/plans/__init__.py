"""Jobs: each takes ``(spark, folder)`` plus settings and returns the DataFrame it computes."""
