"""mercato: a Spark-native lakehouse for marketplace order data.

Raw CSV drops are loaded into bronze tables with lineage, gated on data quality,
cleaned and joined into one order-item silver table, and aggregated into gold marts,
KPIs and exports.  Every step is a DataFrame transformation, so the same code runs on
a laptop (``local[*]``) or a cluster.

Sub-packages:

* ``mercato.functions``  column expressions (parsing, cleaning, derived measures)
* ``mercato.operators``  reusable DataFrame operators (cleaning, joins, quality
  checks, profiling, graph and clustering steps)
* ``mercato.sources``    raw files, bronze ingest, layer storage and exports
* ``mercato.plans``      the data products: silver, marts, KPIs, analytics, pipeline
* ``mercato.streaming``  Structured Streaming jobs over landing folders
"""

__version__ = "0.1.0"
