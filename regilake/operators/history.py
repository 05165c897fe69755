"""Month-over-month history of the register.

Comparisons between a month and the month before are done without
self-joins on whole snapshots: the previous month's rows are shifted one
month forward, unioned with the current month's rows and grouped on the
compared value, so each value carries a two-bit mask of the months it was
seen in.  Set differences and equality then follow from one more
aggregation per key.  Windows are only partitioned by company key, and a
key holds at most one row per month after collapsing, so no window
partition grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regilake.functions.rules import is_foreign
from regilake.operators.profile import profile_rows
from regilake.sources.lake import Lake, months_of
from regilake.sources.storage import fresh_folder

STATE = ["natureza_juridica", "qualificacao_responsavel", "capital_social", "cod_porte"]
CUR, PREV = 1, 2


def _month_span(df: DataFrame):
    """First and last snapshot month of a frame (one aggregate row)."""
    row = df.agg(F.min("data_arquivo").alias("first"), F.max("data_arquivo").alias("last")).first()
    return row["first"], row["last"]


def _in_span(col: str, first, last, after_first: bool = True) -> F.Column:
    lo = F.col(col) > F.lit(first) if after_first else F.col(col) >= F.lit(first)
    return lo & (F.col(col) <= F.lit(last))


def _with_previous(df: DataFrame, value_cols: list[str]) -> DataFrame:
    """Rows of each month tagged CUR, plus the same rows shifted one month
    later tagged PREV, restricted to months that have a month before them
    in the data's range."""
    cur = df.select("data_arquivo", *value_cols, F.lit(CUR).alias("tag"))
    prev = df.select(
        F.add_months("data_arquivo", 1).alias("data_arquivo"), *value_cols, F.lit(PREV).alias("tag")
    )
    first, last = _month_span(df)
    return cur.unionByName(prev).where(_in_span("data_arquivo", first, last))


def _masks(df: DataFrame, key_cols: list[str], value_cols: list[str]) -> DataFrame:
    return (
        _with_previous(df, key_cols + value_cols)
        .groupBy("data_arquivo", *key_cols, *value_cols)
        .agg(F.bit_or("tag").alias("mask"))
    )


def company_changes(companies: DataFrame) -> DataFrame:
    """Keys that appear (new), disappear (gone) or change their set of
    (legal form, qualification, capital, size) tuples (changed)."""
    keyed = companies.where(F.col("cnpj").isNotNull())
    per_key = _masks(keyed, ["cnpj"], STATE).groupBy("data_arquivo", "cnpj").agg(
        F.bool_or(F.col("mask").bitwiseAND(CUR) > 0).alias("in_m"),
        F.bool_or(F.col("mask").bitwiseAND(PREV) > 0).alias("in_p"),
        F.bool_and(F.col("mask") == CUR | PREV).alias("same"),
    )
    change = (
        F.when(F.col("in_m") & ~F.col("in_p"), "new")
        .when(~F.col("in_m") & F.col("in_p"), "gone")
        .when(~F.col("same"), "changed")
    )
    return per_key.select("data_arquivo", "cnpj", change.alias("change")).where(
        F.col("change").isNotNull()
    )


def partner_churn(partners: DataFrame) -> DataFrame:
    """Per company and month: documents added and removed since the month before."""
    docs = partners.where(F.col("cnpj").isNotNull() & F.col("documento_socio").isNotNull())
    per_key = _masks(docs, ["cnpj"], ["documento_socio"]).groupBy("data_arquivo", "cnpj").agg(
        F.count_if(F.col("mask") == CUR).alias("added"),
        F.count_if(F.col("mask") == PREV).alias("removed"),
    )
    return per_key.where((F.col("added") > 0) | (F.col("removed") > 0))


def _collapsed_profile(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Per (month, key): the profile collapsed over the key's company rows."""
    return (
        profile_rows(companies, partners)
        .where(F.col("cnpj").isNotNull())
        .groupBy("data_arquivo", "cnpj")
        .agg(
            F.max("qtde_socios").alias("qtde_socios"),
            F.bool_or("flag_socio_estrangeiro").alias("flag_socio_estrangeiro"),
            F.bool_or("doc_alvo").alias("doc_alvo"),
        )
    )


def target_transitions(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Keys that became targets (entered) or stopped being targets (left)."""
    targets = _collapsed_profile(companies, partners).where("doc_alvo").select("data_arquivo", "cnpj")
    span_source = companies.select("data_arquivo")
    cur = targets.select("data_arquivo", "cnpj", F.lit(CUR).alias("tag"))
    prev = targets.select(F.add_months("data_arquivo", 1).alias("data_arquivo"), "cnpj",
                          F.lit(PREV).alias("tag"))
    first, last = _month_span(span_source)
    masks = (
        cur.unionByName(prev)
        .where(_in_span("data_arquivo", first, last))
        .groupBy("data_arquivo", "cnpj")
        .agg(F.bit_or("tag").alias("mask"))
    )
    change = F.when(F.col("mask") == CUR, "entered").when(F.col("mask") == PREV, "left")
    return masks.select("data_arquivo", "cnpj", change.alias("change")).where(
        F.col("change").isNotNull()
    )


def foreign_partner_trend(partners: DataFrame) -> DataFrame:
    """Months in which a company key gained its first foreign partner
    (``gained``) or lost its last one (``lost``) compared with the month
    before.  A key without partner rows in a month has no foreign partner."""
    flagged = (
        partners.where(F.col("cnpj").isNotNull())
        .where(is_foreign("codigo_qualificacao_socio"))
        .select("data_arquivo", "cnpj")
        .distinct()
    )
    first, last = _month_span(partners)
    cur = flagged.select("data_arquivo", "cnpj", F.lit(CUR).alias("tag"))
    prev = flagged.select(F.add_months("data_arquivo", 1).alias("data_arquivo"), "cnpj",
                          F.lit(PREV).alias("tag"))
    masks = (
        cur.unionByName(prev)
        .where(_in_span("data_arquivo", first, last))
        .groupBy("data_arquivo", "cnpj")
        .agg(F.bit_or("tag").alias("mask"))
    )
    change = F.when(F.col("mask") == CUR, "gained").when(F.col("mask") == PREV, "lost")
    return masks.select("data_arquivo", "cnpj", change.alias("change")).where(
        F.col("change").isNotNull()
    )


def size_transitions(companies: DataFrame) -> DataFrame:
    """Moves between size codes of keys with exactly one code in a month and
    in the month before (null counts as a code)."""
    per_key = (
        companies.where(F.col("cnpj").isNotNull())
        .groupBy("data_arquivo", "cnpj")
        .agg(
            (F.count_distinct("cod_porte") + F.max(F.col("cod_porte").isNull().cast("int"))).alias("codes"),
            F.max("cod_porte").alias("code"),
        )
        .where(F.col("codes") == 1)
    )
    prev = per_key.select(
        F.add_months("data_arquivo", 1).alias("data_arquivo"), "cnpj", F.col("code").alias("from_code")
    )
    return (
        per_key.select("data_arquivo", "cnpj", F.col("code").alias("to_code"))
        .join(prev, ["data_arquivo", "cnpj"])
        .groupBy("data_arquivo", "from_code", "to_code")
        .agg(F.count(F.lit(1)).alias("companies"))
    )


def _month_index(col: str) -> F.Column:
    return F.year(col) * 12 + F.month(col)


def company_history_scd(companies: DataFrame) -> DataFrame:
    """Validity intervals (runs of consecutive months) of each key's versions."""
    versions = (
        companies.where(F.col("cnpj").isNotNull())
        .select("cnpj", *STATE, "data_arquivo")
        .distinct()
    )
    w = Window.partitionBy("cnpj", *STATE).orderBy("data_arquivo")
    islands = versions.withColumn("island", _month_index("data_arquivo") - F.row_number().over(w))
    _, last = _month_span(companies)
    runs = islands.groupBy("cnpj", *STATE, "island").agg(
        F.min("data_arquivo").alias("valid_from"), F.max("data_arquivo").alias("valid_to")
    )
    return runs.select(
        "cnpj", *STATE, "valid_from", "valid_to", (F.col("valid_to") == F.lit(last)).alias("is_current")
    )


def current_register(companies: DataFrame) -> DataFrame:
    """The distinct rows of every key in its latest month."""
    keyed = companies.where(F.col("cnpj").isNotNull())
    latest = keyed.groupBy("cnpj").agg(F.max("data_arquivo").alias("data_arquivo"))
    cols = ["cnpj", "razao_social", *STATE, "data_arquivo"]
    return keyed.join(latest, ["cnpj", "data_arquivo"], "left_semi").select(*cols).distinct()


def company_lifespans(companies: DataFrame) -> DataFrame:
    """First and last month, months present and missing months per key."""
    per_key = (
        companies.where(F.col("cnpj").isNotNull())
        .groupBy("cnpj")
        .agg(
            F.min("data_arquivo").alias("first_month"),
            F.max("data_arquivo").alias("last_month"),
            F.count_distinct("data_arquivo").alias("present"),
        )
    )
    span = _month_index("last_month") - _month_index("first_month") + 1
    return per_key.select(
        "cnpj", "first_month", "last_month", F.col("present").cast("int").alias("months_present"),
        (span - F.col("present")).cast("int").alias("gaps"),
    )


def profile_changes(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Months in which a key's collapsed profile differs from its previous appearance."""
    p = _collapsed_profile(companies, partners)
    w = Window.partitionBy("cnpj").orderBy("data_arquivo")
    cols = ["qtde_socios", "flag_socio_estrangeiro", "doc_alvo"]
    with_prev = p.select("data_arquivo", "cnpj", *[F.lag(c).over(w).alias(f"prev_{c}") for c in cols], *cols)
    differs = None
    for c in cols:
        d = ~F.col(f"prev_{c}").eqNullSafe(F.col(c))
        differs = d if differs is None else differs | d
    return with_prev.where(F.col("prev_qtde_socios").isNotNull() & differs).select(
        "data_arquivo", "cnpj", "prev_qtde_socios", "qtde_socios", "prev_flag_socio_estrangeiro",
        "flag_socio_estrangeiro", "prev_doc_alvo", "doc_alvo",
    )


def capital_changes(companies: DataFrame, min_ratio: float = 1.0) -> DataFrame:
    """Share-capital moves between consecutive months.

    Keys with exactly one distinct, non-null capital value in a month and in
    the month before are compared; a row is emitted when the value changed
    and the larger value is at least ``min_ratio`` times the smaller one (a
    move to or from zero always qualifies).  ``ratio`` is new / previous,
    null when the previous value is zero.
    """
    per_key = (
        companies.where(F.col("cnpj").isNotNull())
        .groupBy("data_arquivo", "cnpj")
        .agg(
            F.count_distinct("capital_social").alias("values"),
            F.count_if(F.col("capital_social").isNull()).alias("nulls"),
            F.max("capital_social").alias("capital"),
        )
        .where((F.col("values") == 1) & (F.col("nulls") == 0))
        .select("data_arquivo", "cnpj", "capital")
    )
    prev = per_key.select(
        F.add_months("data_arquivo", 1).alias("data_arquivo"), "cnpj",
        F.col("capital").alias("prev_capital"),
    )
    hi = F.greatest("capital", "prev_capital").cast("double")
    lo = F.least("capital", "prev_capital").cast("double")
    big_enough = (lo == 0) | (hi >= lo * F.lit(float(min_ratio)))
    ratio = F.when(F.col("prev_capital") != 0, F.col("capital").cast("double") / F.col("prev_capital"))
    return (
        per_key.join(prev, ["data_arquivo", "cnpj"])
        .where((F.col("capital") != F.col("prev_capital")) & big_enough)
        .select("data_arquivo", "cnpj", "prev_capital", "capital", ratio.alias("ratio"))
    )


def partner_tenure(partners: DataFrame) -> DataFrame:
    """Per company and month: how long its current partners have been in place.

    A document's tenure in a month is the number of consecutive months, up
    to and including that month, in which it was a partner of the company.
    Output per (month, key): ``partners`` (distinct documents),
    ``new_partners`` (tenure 1, counted only after the first month of the
    data), ``max_tenure`` and ``avg_tenure``.
    """
    docs = (
        partners.where(F.col("cnpj").isNotNull() & F.col("documento_socio").isNotNull())
        .select("data_arquivo", "cnpj", "documento_socio")
        .distinct()
    )
    w = Window.partitionBy("cnpj", "documento_socio").orderBy("data_arquivo")
    island = _month_index("data_arquivo") - F.row_number().over(w)
    runs = docs.withColumn("island", island)
    w_run = Window.partitionBy("cnpj", "documento_socio", "island").orderBy("data_arquivo")
    tenure = runs.withColumn("tenure", F.row_number().over(w_run))
    first, _ = _month_span(partners)
    return tenure.groupBy("data_arquivo", "cnpj").agg(
        F.count(F.lit(1)).alias("partners"),
        F.count_if((F.col("tenure") == 1) & (F.col("data_arquivo") > F.lit(first))).alias("new_partners"),
        F.max("tenure").cast("int").alias("max_tenure"),
        F.avg("tenure").alias("avg_tenure"),
    )


# ------------------------------------------------------- current-state merge

CURRENT_COLUMNS = ["cnpj", "qtde_socios", "flag_socio_estrangeiro", "doc_alvo", "first_seen", "last_seen"]


def merge_profile(current: DataFrame | None, month_profile: DataFrame) -> DataFrame:
    """Upsert one month's collapsed profile into the current-state table.

    ``month_profile`` has ``data_arquivo, cnpj`` and the profile columns.  A
    key seen again takes the new values (unless the month is older than the
    key's last seen month), a new key is inserted, a key missing from the
    month is kept unchanged.  Merging the same month twice changes nothing.
    """
    upd = month_profile.select(
        "cnpj", "qtde_socios", "flag_socio_estrangeiro", "doc_alvo",
        F.col("data_arquivo").alias("m"),
    )
    if current is None:
        return upd.select("cnpj", "qtde_socios", "flag_socio_estrangeiro", "doc_alvo",
                          F.col("m").alias("first_seen"), F.col("m").alias("last_seen"))
    c = current.alias("c")
    u = upd.alias("u")
    joined = c.join(u, F.col("c.cnpj") == F.col("u.cnpj"), "full_outer")
    newer = F.col("u.cnpj").isNotNull() & (
        F.col("c.cnpj").isNull() | (F.col("u.m") >= F.col("c.last_seen"))
    )

    def pick(name: str) -> F.Column:
        return F.when(newer, F.col(f"u.{name}")).otherwise(F.col(f"c.{name}")).alias(name)

    return joined.select(
        F.coalesce(F.col("c.cnpj"), F.col("u.cnpj")).alias("cnpj"),
        pick("qtde_socios"),
        pick("flag_socio_estrangeiro"),
        pick("doc_alvo"),
        F.least(F.col("c.first_seen"), F.col("u.m")).alias("first_seen"),
        F.greatest(F.col("c.last_seen"), F.col("u.m")).alias("last_seen"),
    )


def merge_current_profile(spark: SparkSession, companies: DataFrame, partners: DataFrame,
                          state_root: str) -> DataFrame:
    """Merge every month, in order, into a keyed current-state table.

    The per-month collapsed profile is computed for all months in one job
    and stored partitioned by month; each merge step then reads only its
    month.  Each merged version is written to its own folder and read back,
    which cuts the lineage so the plan does not grow with the number of
    months and a lost executor never recomputes earlier merges.
    """
    from regilake.sources.snapshots import read_snapshots, write_months

    monthly = f"{state_root}/monthly_profile"
    write_months(_collapsed_profile(companies, partners), monthly, gather=True)
    collapsed = read_snapshots(spark, monthly)
    current = None
    for i, m in enumerate(months_of(collapsed)):
        step = merge_profile(current, collapsed.where(F.col("data_arquivo") == F.lit(m)))
        path = f"{state_root}/version={i:04d}"
        step.select(*CURRENT_COLUMNS).write.mode("overwrite").parquet(path)
        current = spark.read.parquet(path)
    if current is None:
        raise ValueError("no company months to merge")
    return current


# ---------------------------------------------------------------- lake jobs


def capital_changes_job(spark: SparkSession, lake_root: str, min_ratio: float = 1.0) -> DataFrame:
    """Share-capital moves between consecutive months."""
    return capital_changes(Lake(spark, lake_root).companies(), min_ratio)


def partner_tenure_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """How long each company's current partners have been in place, per month."""
    return partner_tenure(Lake(spark, lake_root).partners())


def foreign_partner_trend_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """Months in which a company gained its first or lost its last foreign partner."""
    return foreign_partner_trend(Lake(spark, lake_root).partners())


def company_changes_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """Company keys that appear, disappear or change their attributes from one month to the next."""
    return company_changes(Lake(spark, lake_root).companies())


def partner_churn_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """Partner documents added and removed per company since the month before."""
    return partner_churn(Lake(spark, lake_root).partners())


def target_transitions_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """Company keys that became targets or stopped being targets from one month to the next."""
    lake = Lake(spark, lake_root)
    return target_transitions(lake.companies(), lake.partners())


def size_transitions_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """Matrix of size-code moves between consecutive months."""
    return size_transitions(Lake(spark, lake_root).companies())


def company_history_scd_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """Validity intervals of each company's attribute versions across the months."""
    return company_history_scd(Lake(spark, lake_root).companies())


def current_register_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """The latest known rows of every company key, closed companies included."""
    return current_register(Lake(spark, lake_root).companies())


def company_lifespans_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """First and last month, months present and gaps per company key."""
    return company_lifespans(Lake(spark, lake_root).companies())


def profile_changes_job(spark: SparkSession, lake_root: str) -> DataFrame:
    """Months in which a company's collapsed profile differs from its previous appearance."""
    lake = Lake(spark, lake_root)
    return profile_changes(lake.companies(), lake.partners())


def merge_current_profile_job(spark: SparkSession, lake_root: str, state_root: str | None = None):
    """Merge every silver month, in order, into the keyed current-profile table; returns it."""
    lake = Lake(spark, lake_root)
    state_root = state_root or fresh_folder(spark, "current-profile")
    return merge_current_profile(spark, lake.companies(), lake.partners(), state_root)


# ------------------------------------- equivalent SQL, used by the tests

_STATE_COLS = "natureza_juridica, qualificacao_responsavel, capital_social, cod_porte"
_MONTHS = "(SELECT min(data_arquivo) AS lo, max(data_arquivo) AS hi FROM empresas)"

COMPANY_CHANGES_SQL = f"""
WITH s AS (SELECT DISTINCT data_arquivo, cnpj, {_STATE_COLS} FROM empresas WHERE cnpj IS NOT NULL),
k AS (SELECT DISTINCT data_arquivo, cnpj FROM s),
pairs AS (
  SELECT m.d AS data_arquivo, c.cnpj FROM (SELECT DISTINCT data_arquivo AS d FROM empresas) m, k c
  WHERE c.data_arquivo IN (m.d, CAST(m.d - INTERVAL 1 MONTH AS DATE))
    AND m.d > (SELECT lo FROM {_MONTHS}) GROUP BY ALL),
cmp AS (
  SELECT p.data_arquivo, p.cnpj,
    EXISTS (SELECT 1 FROM k WHERE k.data_arquivo = p.data_arquivo AND k.cnpj = p.cnpj) AS in_m,
    EXISTS (SELECT 1 FROM k WHERE k.data_arquivo = CAST(p.data_arquivo - INTERVAL 1 MONTH AS DATE)
            AND k.cnpj = p.cnpj) AS in_p,
    (SELECT count(*) FROM (
       (SELECT {_STATE_COLS} FROM s WHERE s.data_arquivo = p.data_arquivo AND s.cnpj = p.cnpj
        EXCEPT SELECT {_STATE_COLS} FROM s WHERE s.data_arquivo = CAST(p.data_arquivo - INTERVAL 1 MONTH AS DATE)
        AND s.cnpj = p.cnpj)
       UNION ALL
       (SELECT {_STATE_COLS} FROM s WHERE s.data_arquivo = CAST(p.data_arquivo - INTERVAL 1 MONTH AS DATE)
        AND s.cnpj = p.cnpj
        EXCEPT SELECT {_STATE_COLS} FROM s WHERE s.data_arquivo = p.data_arquivo AND s.cnpj = p.cnpj))) AS diff
  FROM pairs p)
SELECT data_arquivo, cnpj,
  CASE WHEN in_m AND NOT in_p THEN 'new' WHEN in_p AND NOT in_m THEN 'gone' ELSE 'changed' END AS change
FROM cmp WHERE NOT (in_m AND in_p AND diff = 0)
"""

PARTNER_CHURN_SQL = f"""
WITH d AS (SELECT DISTINCT data_arquivo, cnpj, documento_socio FROM socios
           WHERE cnpj IS NOT NULL AND documento_socio IS NOT NULL),
m AS (SELECT DISTINCT data_arquivo AS d FROM socios),
a AS (SELECT c.data_arquivo, c.cnpj, count(*) AS added FROM d c
      WHERE NOT EXISTS (SELECT 1 FROM d p WHERE p.cnpj = c.cnpj AND p.documento_socio = c.documento_socio
                        AND p.data_arquivo = CAST(c.data_arquivo - INTERVAL 1 MONTH AS DATE))
        AND c.data_arquivo > (SELECT min(data_arquivo) FROM socios) GROUP BY ALL),
r AS (SELECT CAST(p.data_arquivo + INTERVAL 1 MONTH AS DATE) AS data_arquivo, p.cnpj, count(*) AS removed FROM d p
      WHERE NOT EXISTS (SELECT 1 FROM d c WHERE p.cnpj = c.cnpj AND p.documento_socio = c.documento_socio
                        AND c.data_arquivo = CAST(p.data_arquivo + INTERVAL 1 MONTH AS DATE))
        AND p.data_arquivo < (SELECT max(data_arquivo) FROM socios) GROUP BY ALL)
SELECT data_arquivo, cnpj, CAST(coalesce(added, 0) AS BIGINT) AS added,
       CAST(coalesce(removed, 0) AS BIGINT) AS removed
FROM a FULL OUTER JOIN r USING (data_arquivo, cnpj)
"""

_COLLAPSED = """
WITH s AS (
  SELECT data_arquivo, cnpj, count(DISTINCT documento_socio) AS n,
         bool_or(coalesce(regexp_full_match(trim(codigo_qualificacao_socio), '\\+?0*23'), false)) AS f
  FROM socios WHERE cnpj IS NOT NULL GROUP BY ALL),
p AS (
  SELECT e.data_arquivo, e.cnpj, CAST(max(coalesce(s.n, 0)) AS BIGINT) AS qtde_socios,
         bool_or(coalesce(s.f, false)) AS flag_socio_estrangeiro,
         bool_or(coalesce(e.cod_porte = '03' AND coalesce(s.n, 0) > 1, false)) AS doc_alvo
  FROM empresas e LEFT JOIN s ON e.data_arquivo = s.data_arquivo AND e.cnpj = s.cnpj
  WHERE e.cnpj IS NOT NULL GROUP BY ALL)
"""

TARGET_TRANSITIONS_SQL = _COLLAPSED + f""",
t AS (SELECT data_arquivo, cnpj FROM p WHERE doc_alvo),
b AS {_MONTHS}
SELECT * FROM (
  SELECT data_arquivo, cnpj, 'entered' AS change FROM t
  WHERE data_arquivo > (SELECT lo FROM b) AND NOT EXISTS (
    SELECT 1 FROM t q WHERE q.cnpj = t.cnpj AND q.data_arquivo = CAST(t.data_arquivo - INTERVAL 1 MONTH AS DATE))
  UNION ALL
  SELECT CAST(data_arquivo + INTERVAL 1 MONTH AS DATE), cnpj, 'left' FROM t
  WHERE data_arquivo < (SELECT hi FROM b) AND NOT EXISTS (
    SELECT 1 FROM t q WHERE q.cnpj = t.cnpj AND q.data_arquivo = CAST(t.data_arquivo + INTERVAL 1 MONTH AS DATE)))
"""

PROFILE_CHANGES_SQL = _COLLAPSED + """,
l AS (SELECT *, lag(qtde_socios) OVER w AS prev_qtde_socios,
             lag(flag_socio_estrangeiro) OVER w AS prev_flag_socio_estrangeiro,
             lag(doc_alvo) OVER w AS prev_doc_alvo
      FROM p WINDOW w AS (PARTITION BY cnpj ORDER BY data_arquivo))
SELECT data_arquivo, cnpj, prev_qtde_socios, qtde_socios, prev_flag_socio_estrangeiro,
       flag_socio_estrangeiro, prev_doc_alvo, doc_alvo
FROM l WHERE prev_qtde_socios IS NOT NULL AND (prev_qtde_socios <> qtde_socios
  OR prev_flag_socio_estrangeiro <> flag_socio_estrangeiro OR prev_doc_alvo <> doc_alvo)
"""

MERGE_CURRENT_PROFILE_SQL = _COLLAPSED + """
SELECT cnpj, arg_max(qtde_socios, data_arquivo) AS qtde_socios,
       arg_max(flag_socio_estrangeiro, data_arquivo) AS flag_socio_estrangeiro,
       arg_max(doc_alvo, data_arquivo) AS doc_alvo,
       min(data_arquivo) AS first_seen, max(data_arquivo) AS last_seen
FROM p GROUP BY cnpj
"""

SIZE_TRANSITIONS_SQL = """
WITH k AS (SELECT data_arquivo, cnpj, any_value(cod_porte) AS code FROM empresas WHERE cnpj IS NOT NULL
           GROUP BY ALL HAVING count(DISTINCT cod_porte) + max(CASE WHEN cod_porte IS NULL THEN 1 ELSE 0 END) = 1)
SELECT c.data_arquivo, p.code AS from_code, c.code AS to_code, CAST(count(*) AS BIGINT) AS companies
FROM k c JOIN k p ON p.cnpj = c.cnpj AND p.data_arquivo = CAST(c.data_arquivo - INTERVAL 1 MONTH AS DATE)
GROUP BY ALL
"""

COMPANY_HISTORY_SCD_SQL = f"""
WITH v AS (SELECT DISTINCT cnpj, {_STATE_COLS}, data_arquivo FROM empresas WHERE cnpj IS NOT NULL),
i AS (SELECT *, (year(data_arquivo) * 12 + month(data_arquivo))
        - row_number() OVER (PARTITION BY cnpj, {_STATE_COLS} ORDER BY data_arquivo) AS island FROM v)
SELECT cnpj, {_STATE_COLS}, min(data_arquivo) AS valid_from, max(data_arquivo) AS valid_to,
       max(data_arquivo) = (SELECT max(data_arquivo) FROM empresas) AS is_current
FROM i GROUP BY cnpj, {_STATE_COLS}, island
"""

CURRENT_REGISTER_SQL = """
SELECT DISTINCT e.cnpj, razao_social, natureza_juridica, qualificacao_responsavel, capital_social, cod_porte,
       e.data_arquivo
FROM empresas e JOIN (SELECT cnpj, max(data_arquivo) AS m FROM empresas WHERE cnpj IS NOT NULL GROUP BY cnpj) l
  ON e.cnpj = l.cnpj AND e.data_arquivo = l.m
"""

COMPANY_LIFESPANS_SQL = """
SELECT cnpj, min(data_arquivo) AS first_month, max(data_arquivo) AS last_month,
       CAST(count(DISTINCT data_arquivo) AS INTEGER) AS months_present,
       CAST((year(max(data_arquivo)) * 12 + month(max(data_arquivo)))
            - (year(min(data_arquivo)) * 12 + month(min(data_arquivo))) + 1
            - count(DISTINCT data_arquivo) AS INTEGER) AS gaps
FROM empresas WHERE cnpj IS NOT NULL GROUP BY cnpj
"""

CAPITAL_CHANGES_SQL = """
WITH k AS (SELECT data_arquivo, cnpj, max(capital_social) AS capital FROM empresas WHERE cnpj IS NOT NULL
           GROUP BY ALL HAVING count(DISTINCT capital_social) = 1 AND count(capital_social) = count(*))
SELECT c.data_arquivo, c.cnpj, p.capital AS prev_capital, c.capital,
       CASE WHEN p.capital <> 0 THEN CAST(c.capital AS DOUBLE) / p.capital END AS ratio
FROM k c JOIN k p ON p.cnpj = c.cnpj AND p.data_arquivo = CAST(c.data_arquivo - INTERVAL 1 MONTH AS DATE)
WHERE c.capital <> p.capital
"""

FOREIGN_PARTNER_TREND_SQL = """
WITH f AS (SELECT DISTINCT data_arquivo, cnpj FROM socios
           WHERE cnpj IS NOT NULL AND regexp_full_match(trim(codigo_qualificacao_socio), '\\+?0*23')),
b AS (SELECT min(data_arquivo) AS lo, max(data_arquivo) AS hi FROM socios)
SELECT data_arquivo, cnpj, 'gained' AS change FROM f
WHERE data_arquivo > (SELECT lo FROM b) AND NOT EXISTS (
  SELECT 1 FROM f q WHERE q.cnpj = f.cnpj AND q.data_arquivo = CAST(f.data_arquivo - INTERVAL 1 MONTH AS DATE))
UNION ALL
SELECT CAST(data_arquivo + INTERVAL 1 MONTH AS DATE), cnpj, 'lost' FROM f
WHERE data_arquivo < (SELECT hi FROM b) AND NOT EXISTS (
  SELECT 1 FROM f q WHERE q.cnpj = f.cnpj AND q.data_arquivo = CAST(f.data_arquivo + INTERVAL 1 MONTH AS DATE))
"""

PARTNER_TENURE_SQL = """
WITH d AS (SELECT DISTINCT data_arquivo, cnpj, documento_socio FROM socios
           WHERE cnpj IS NOT NULL AND documento_socio IS NOT NULL),
i AS (SELECT *, (year(data_arquivo) * 12 + month(data_arquivo))
        - row_number() OVER (PARTITION BY cnpj, documento_socio ORDER BY data_arquivo) AS island FROM d),
t AS (SELECT *, row_number() OVER (PARTITION BY cnpj, documento_socio, island ORDER BY data_arquivo) AS tenure
      FROM i)
SELECT data_arquivo, cnpj, CAST(count(*) AS BIGINT) AS partners,
       CAST(count_if(tenure = 1 AND data_arquivo > (SELECT min(data_arquivo) FROM socios)) AS BIGINT)
         AS new_partners,
       CAST(max(tenure) AS INTEGER) AS max_tenure, avg(tenure) AS avg_tenure
FROM t GROUP BY data_arquivo, cnpj
"""

SQL_CASES = {
    "company_changes": (company_changes_job, COMPANY_CHANGES_SQL),
    "partner_churn": (partner_churn_job, PARTNER_CHURN_SQL),
    "target_transitions": (target_transitions_job, TARGET_TRANSITIONS_SQL),
    "profile_changes": (profile_changes_job, PROFILE_CHANGES_SQL),
    "merge_current_profile": (merge_current_profile_job, MERGE_CURRENT_PROFILE_SQL),
    "size_transitions": (size_transitions_job, SIZE_TRANSITIONS_SQL),
    "company_history_scd": (company_history_scd_job, COMPANY_HISTORY_SCD_SQL),
    "current_register": (current_register_job, CURRENT_REGISTER_SQL),
    "company_lifespans": (company_lifespans_job, COMPANY_LIFESPANS_SQL),
    "capital_changes": (capital_changes_job, CAPITAL_CHANGES_SQL),
    "foreign_partner_trend": (foreign_partner_trend_job, FOREIGN_PARTNER_TREND_SQL),
    "partner_tenure": (partner_tenure_job, PARTNER_TENURE_SQL),
}
