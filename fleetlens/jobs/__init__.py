"""Jobs that write output: the ten reports, the report bundle, and table maintenance.

A job takes ``(spark, source, output)`` and returns a DataFrame summarizing what it wrote. If ``output`` is
omitted, it writes to a new location in the cluster's shared directory. Jobs never modify their source.
"""
