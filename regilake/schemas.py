"""Schemas of every layer and the dataset specifications.

Column names keep the register's own Portuguese names because downstream
consumers read them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

COMPANY_FIELDS = (
    "cnpj",
    "razao_social",
    "natureza_juridica",
    "qualificacao_responsavel",
    "capital_social",
    "cod_porte",
)
PARTNER_FIELDS = (
    "cnpj",
    "tipo_socio",
    "nome_socio",
    "documento_socio",
    "codigo_qualificacao_socio",
)

COMPANIES_SILVER = T.StructType(
    [
        T.StructField("cnpj", T.StringType()),
        T.StructField("razao_social", T.StringType()),
        T.StructField("natureza_juridica", T.IntegerType()),
        T.StructField("qualificacao_responsavel", T.IntegerType()),
        T.StructField("capital_social", T.FloatType()),
        T.StructField("cod_porte", T.StringType()),
        T.StructField("data_arquivo", T.DateType()),
    ]
)
PARTNERS_SILVER = T.StructType(
    [
        T.StructField("cnpj", T.StringType()),
        T.StructField("tipo_socio", T.IntegerType()),
        T.StructField("nome_socio", T.StringType()),
        T.StructField("documento_socio", T.StringType()),
        T.StructField("codigo_qualificacao_socio", T.StringType()),
        T.StructField("data_arquivo", T.DateType()),
    ]
)
GOLD = T.StructType(
    [
        T.StructField("cnpj", T.StringType()),
        T.StructField("qtde_socios", T.LongType(), False),
        T.StructField("flag_socio_estrangeiro", T.BooleanType(), False),
        T.StructField("doc_alvo", T.BooleanType(), False),
    ]
)
GOLD_COLUMNS = ("cnpj", "qtde_socios", "flag_socio_estrangeiro", "doc_alvo")

BRONZE_LINES = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("data_arquivo", T.DateType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("member", T.StringType()),
        T.StructField("linha", T.LongType()),
        T.StructField("conteudo", T.BinaryType()),
    ]
)


@dataclass(frozen=True)
class DatasetSpec:
    """One register dataset: its name, archive prefix and typed fields."""

    name: str
    archive_prefix: str
    fields: tuple[str, ...]
    silver_schema: T.StructType

    @property
    def width(self) -> int:
        return len(self.fields)


COMPANIES = DatasetSpec("empresas", "Empresas", COMPANY_FIELDS, COMPANIES_SILVER)
PARTNERS = DatasetSpec("socios", "Socios", PARTNER_FIELDS, PARTNERS_SILVER)
DATASETS = {spec.name: spec for spec in (COMPANIES, PARTNERS)}


def dataset(name: str) -> DatasetSpec:
    """Return the spec of a dataset, rejecting unknown names."""
    try:
        return DATASETS[name]
    except KeyError:
        raise ValueError(
            f"unknown dataset {name!r}; expected one of {sorted(DATASETS)}"
        ) from None
