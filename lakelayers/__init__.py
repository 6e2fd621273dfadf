"""Layered (Bronze -> Silver -> Gold) order warehouse on Spark.

Operators are pure ``DataFrame -> DataFrame`` functions with column names as
parameters; only the sinks in :mod:`lakelayers.sources.sinks` and the runners in
:mod:`lakelayers.plans.pipeline` and :mod:`lakelayers.streaming` do I/O.
"""

__version__ = "0.1.0"
