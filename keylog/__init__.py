"""keylog: keyed event logs and the tables derived from them, on Spark.

Batch jobs live in ``keylog.plans`` (one module per data set), streaming jobs in
``keylog.streaming``; both build on ``keylog.operators`` (notably ``keyed_scan``),
``keylog.functions`` and ``keylog.sources``. ``python -m keylog list`` shows the batch jobs.
"""
