"""Weekly retail market-share reporting on Spark.

From weekly online and store sales feeds, find the reporting week, compute
each tracked brand's unit share per sales channel with its year-on-year
change, list each brand's best-selling models with share, weighted price and
market-wide rank, and publish the results to a reporting table.  Everything
is a DataFrame-to-DataFrame operator; see :mod:`shelfshare.jobs` for
ready-made jobs over a folder of tables.
"""

from shelfshare.operators.weeks import Periods, resolve_reporting_week
from shelfshare.spec import ReportSpec, read_specs

__all__ = ["Periods", "ReportSpec", "read_specs", "resolve_reporting_week"]
