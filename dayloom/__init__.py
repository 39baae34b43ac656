"""dayloom: recurring-ETL and scheduler-history analytics as Spark DataFrame jobs.

The library decodes JSON order documents and totals them per document, key or
day (in batch or as a stream), reads files, archives, logs and database tables,
reconciles listings and audits installed versions, and analyses run history for
missing intervals, missed deadlines, concurrency peaks and silent heartbeats.

Every job is a plain function from DataFrames (or a table folder) to a
DataFrame; Catalyst plans the work and nothing is collected to the driver.
"""

import sys

from pyspark import cloudpickle

from dayloom.session import build_session, shared_work_dir

# Ship the library's Python helpers (pandas UDFs, grouped functions) to the
# executors by value, so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["build_session", "shared_work_dir"]
