"""aerolith: flight analytics, sensor and change streams, medians, rolling
statistics and kernel-approximated classifiers as composable PySpark jobs.

Operators are plain ``DataFrame -> DataFrame`` functions with columns as
parameters (``aerolith.operators``, ``aerolith.functions``); sources and sinks
live in ``aerolith.sources``; stream runners and stateful operators in
``aerolith.streaming``; ``aerolith.plans`` binds them to concrete tables as
named jobs taking ``(spark, folder)``.
"""

__version__ = "0.1.0"
