"""cartwright: catalogue sync and search attribution for many shops on Spark.

The package turns shop tables (products, descriptions, categories, specials,
orders, settings) and the shops' hook-call log into:

* nested, search-ready product documents (``operators.catalog``),
* compacted product changes, upserts and tombstones (``operators.changes``),
* search-to-order attribution and conversion reports (``operators.attribution``
  and ``operators.reports``),
* delivery bookkeeping over the outbound call log (``operators.delivery``),

as batch jobs (``plans``) and Structured Streaming queries (``streaming``).
Every function takes and returns DataFrames; nothing is collected to the
Spark driver.
"""

from cartwright.config import DEFAULT_AS_OF

__all__ = ["DEFAULT_AS_OF"]
