"""Training-data operators: filtering, near copies, repeated passages, mixing, scoring.

Every operator takes DataFrames and returns a DataFrame that Spark partitions and
shuffles; NumPy and Arrow appear only inside tasks, on batches of bounded size.
"""
