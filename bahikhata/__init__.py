"""Spark jobs for a multi-shop retail back office.

Every shop of a hosted billing service shares one set of tables. The jobs in
this package compute reports, posting decisions, imports, documents and live
streams for all shops at once: ``tenant_id`` is the leading key of every join,
group and window.

Layout:

* ``sources``   - typed table reads, accounting XML and workbook codecs.
* ``functions`` - Column expressions: money rounding, text trimming, barcodes,
  number parsing, formatting.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - runnable jobs: ``job(spark, folder, **params) -> DataFrame``.
* ``streaming`` - Structured Streaming jobs.
"""

__all__ = ["session"]
