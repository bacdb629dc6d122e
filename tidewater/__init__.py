"""tidewater: stream and changelog analytics as Spark DataFrame jobs.

Event-time windows and late data, stream joins and enrichment, top-N rankings,
keyed state and timers, event pattern matching, rule tables, change data
capture, and idempotent keyed or partitioned table loads.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions; the named
jobs in :mod:`tidewater.plans` read a folder of Parquet tables and return a
DataFrame.
"""

from tidewater.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
