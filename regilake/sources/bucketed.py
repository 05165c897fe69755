"""Co-located silver layout for bulk profiling.

Silver snapshots saved as bucketed, sorted catalog tables let the profile run
with a single small shuffle:

* companies are bucketed on (``data_arquivo``, ``cnpj``), the join key;
* partners are bucketed on (``data_arquivo``, ``cnpj``, ``documento_socio``),
  the key of the first, distinct stage of the partner count.

With the same bucket count on both, the distinct stage runs inside each
partner bucket, only the per-bucket partial counts (one row per company and
bucket) are shuffled, and the company side is joined in place.  Bucketing
partners on the document as well keeps a company that holds a large share
of all partner rows spread over every bucket instead of one.  Files are
sorted by month first, so a one-month query still skips most row groups
through Parquet statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from regilake.schemas import COMPANIES, PARTNERS, DatasetSpec

BUCKET_KEYS = {
    COMPANIES.name: ("data_arquivo", "cnpj"),
    PARTNERS.name: ("data_arquivo", "cnpj", "documento_socio"),
}


def save_bucketed_snapshots(df: DataFrame, spec: DatasetSpec, table: str, buckets: int,
                            path: str | None = None) -> None:
    """Save silver records of ``spec`` as a bucketed, sorted catalog table.

    ``path`` makes it an external table at that location.  Use the same
    ``buckets`` for companies and partners.
    """
    keys = BUCKET_KEYS[spec.name]
    writer = df.write.mode("overwrite").format("parquet").bucketBy(buckets, *keys).sortBy(*keys)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
