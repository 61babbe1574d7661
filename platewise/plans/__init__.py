"""Jobs: read the given tables, run the operators, store each layer.

Every job is a function ``(spark, inputs, ...) -> DataFrame`` where ``inputs``
is the folder holding the raw tables. Stored layers live under the shared
storage folder (``spark.checkpoint.dir``), keyed by the input folder, its file
signatures and the job parameters, so a report reuses the published table a
previous build stored from the same inputs.
"""
