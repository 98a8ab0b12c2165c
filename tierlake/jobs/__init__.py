"""Runnable jobs: each takes a session and the folder of source tables.

A job reads ``client_extract``, ``account_extract`` and ``tx_messages`` from
the folder, runs one stage or report of the pipeline and returns its result
as a DataFrame.  Jobs that write tables write them under a fresh folder
inside the cluster's shared folder (``spark.checkpoint.dir``).
"""
