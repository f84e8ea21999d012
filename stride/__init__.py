"""stride: Spark jobs for an employee sport-benefits scheme.

The package computes each employee's commute bonus, wellness days and cost
to the employer, audits declared commutes against stored route lookups,
validates and loads activity batches, generates reproducible activity
histories, and turns the activity table's change stream into personalised
congratulation messages.

Layout:

* ``functions``  column expressions (text formats, route parsing, change decoding, draws)
* ``operators``  DataFrame-to-DataFrame business logic
* ``sources``    readers for tables, workbooks, JDBC and change streams
* ``sinks``      CSV export, partitioned layouts, outbox, quarantine and delivery
* ``plans``      runnable jobs over a folder of tables, one per report
* ``streaming``  Structured Streaming jobs over the change stream
"""

import sys

from stride.rules import DEFAULT_RULES, SchemeRules

__all__ = ["DEFAULT_RULES", "SchemeRules"]


def _ship_code_with_tasks() -> None:
    """Pickle this package's functions by value inside Python UDFs.

    Executors then run the pandas UDFs and stateful functions defined here
    without having the package installed. Installing it on the executors
    (or passing it with ``--py-files``) works as well and is preferred for
    large deployments.
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
