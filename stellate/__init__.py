"""stellate: build a dimensional warehouse from raw records with Spark.

The library reads CSV exports and stored tables, cleans and deduplicates them in file
order, rolls readings up to days, fills gaps in series, assigns dense surrogate keys,
builds dimension and fact tables and checks primary and foreign keys.  Every step is a
function from DataFrames to DataFrames, so it composes with ``df.transform`` and lets
Catalyst plan the whole job.

Subpackages:

* ``stellate.sources``   CSV, text-line bulk loads, JDBC and the versioned table store.
* ``stellate.functions`` column-level helpers: renames, casts, case, rounding, maps.
* ``stellate.operators`` deduplication, numbering, gap filling, joins, constraints.
* ``stellate.plans``     the incident-and-weather warehouse and its reports.
* ``stellate.streaming`` incremental versions of the daily rollups.
"""

__version__ = "0.1.0"
