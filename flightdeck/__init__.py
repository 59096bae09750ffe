"""Flight-operations analytics on Spark: punctuality, delays, volumes, destinations and feed quality.

Reports live in :mod:`flightdeck.plans.reports` (and ``quality``, ``filters``);
runnable jobs over stored tables in :mod:`flightdeck.plans.jobs`; streaming
versions in :mod:`flightdeck.streaming`.
"""

__version__ = "0.1.0"
