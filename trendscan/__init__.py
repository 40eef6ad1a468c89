"""Daily market data and rule-based trend screening of stocks on Apache Spark.

The package keeps a panel of daily stock bars and a benchmark series up to
date from landed exchange responses, computes per-symbol factors (moving
averages, 52-week extremes, momentum, relative strength) and selects symbols
with composable rules, all as ordinary DataFrame plans.

Subpackages:

* ``sources``   -- table schemas, readers, the landed-response decoders and the
  partitioned bar store.
* ``functions`` -- column expressions: IEEE division, number cleaning, rules.
* ``operators`` -- reusable DataFrame operators: per-symbol windows, latest
  snapshot, top-k and distributed ranking, keep-latest, overlay upserts,
  grouped pandas maps.
* ``plans``     -- the jobs: factors, screens, analytics, calendar and ingest.
* ``streaming`` -- Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
