"""marquee: clean, reconcile and publish film data with Spark.

The library turns three raw film sources -- scraped infobox records with
varying keys, an all-text film catalog and a large log of user star ratings --
into one reconciled movies table, plus the rating histograms, data-quality
audits and reports built on top of it.

Layout:

* ``sources``   -- readers for the raw tables and atomic table sinks.
* ``functions`` -- column expressions (money, dates, durations, ids, JSON kinds).
* ``operators`` -- DataFrame -> DataFrame building blocks (filters, key merging,
  dedup, profiling, joins, histograms, connected components).
* ``plans``     -- the composed jobs, one function per published query, each
  taking ``(spark, base_dir)`` where ``base_dir`` holds the raw tables.
* ``streaming`` -- continuously updated versions of the rating and record jobs.
"""

__all__ = ["fields"]
