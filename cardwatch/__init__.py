"""cardwatch: card-transaction screening and reconciliation on Spark.

The library decodes JSON transaction messages from a message topic, flags
high-value payments and impossible travel with event-time rules, loads alerts
and valid transactions into insert-if-absent ledgers, exports partitioned
Parquet and reconciles validated against blocked amounts per six-hour period.
Everything is expressed with the DataFrame API and Structured Streaming so
that Catalyst plans it and the work spreads over the cluster.

Sub-packages:

* ``sources``   - schemas and readers for topic tables, streams and ledgers
* ``functions`` - column expressions (payload decoding, time parsing, cents,
  report formatting)
* ``operators`` - DataFrame -> DataFrame batch operators
* ``streaming`` - Structured Streaming forms of the screening and loaders
* ``plans``     - runnable jobs over a folder of tables, one per query
"""

from cardwatch.session import ensure_utc, get_session, work_dir

__all__ = ["ensure_utc", "get_session", "work_dir"]
