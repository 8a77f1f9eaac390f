"""comanda: restaurant-group analytics and supply data jobs on Apache Spark.

The library turns till (POS) exports, guest surveys and the restaurant-to-plant
requisition ledger into report tables for every tenant and branch at once.
Every operator is a plain ``DataFrame -> DataFrame`` transformation built from
Spark's own functions, so Catalyst plans, prunes and pushes down filters, and
the work is partitioned and shuffled by Spark across the cluster.

Layout:

* ``comanda.functions`` - column expressions (text cleaning, locale numbers,
  till times, business days).
* ``comanda.sources`` - typed table readers and CSV readers.
* ``comanda.operators`` - the transformations, grouped by domain.
* ``comanda.plans`` - whole jobs that read tables from a folder, run operators
  and write report tables.
* ``comanda.streaming`` - Structured Streaming versions of the ingestion jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
