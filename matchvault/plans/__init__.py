"""Batch jobs, each a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` holds the input tables of :mod:`matchvault.sources.tables`. Jobs that write data also
take an output folder, ``out``. It defaults to a new folder under the session's
``spark.checkpoint.dir``; pass the same ``out`` again to resume an earlier run. Jobs that merge
changes into stored state use ``logs_raw`` as the initial state and expect it to remain unchanged.
Read-only jobs also accept a warehouse in place of ``data_dir``; see
:mod:`matchvault.storage.holdings`.
"""
