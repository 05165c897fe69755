"""regilake: a PySpark lake for monthly company-register snapshots.

Companies (``empresas``) and their partners (``socios``) arrive every month as
ZIP archives of semicolon-separated Latin-1 text.  The library unpacks them on
Spark into bronze lines, types them into silver snapshots partitioned by
``data_arquivo`` and publishes a gold profile per company row: the number of
distinct partner documents, whether any partner is foreign and whether the
company is a target.  Around that core it offers data-quality reports, month
over month history, ownership graphs, approximate monitors and streaming
ingest.

Subpackages:

* ``regilake.functions`` -- column expressions (parsing, business rules).
* ``regilake.sources``   -- readers and writers (archives as rows or by
  path, bronze, silver, gold, bucketed layout, catalog table, CSV and JSON
  exports).
* ``regilake.operators`` -- DataFrame -> DataFrame operators (profile, quality,
  history, ownership graph, statistics).
* ``regilake.plans``     -- composite jobs (run one month, backfill, resume).
* ``regilake.streaming`` -- Structured Streaming variants of the ingest jobs.
"""

__version__ = "0.1.0"
