"""Named jobs over concrete tables, one module per data set: ``flights``,
``sensors``, ``changes``, ``quotes``, ``prices`` and ``digits``. Each job
takes ``(spark, folder)`` and returns a DataFrame."""
