"""Checks of the HR sources before they are partitioned: month spellings, late entries,
company-code spellings, version history and exact duplicates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.ordered import running_sum
from lakeward.functions.text import normalize_year_month, strip_space
from lakeward.functions.versions import valid_versions
from lakeward.session import read_table


def year_month_spellings(changes: DataFrame) -> DataFrame:
    """Per raw ``year_month`` spelling: its canonical month, rows, and rows matching the
    month of ``effective_on``."""
    norm = normalize_year_month(F.col("year_month"))
    return (
        changes.select(
            F.col("year_month").alias("raw"), norm.alias("normalized"),
            (norm == F.date_format("effective_on", "yyyy-MM")).alias("m"),
        )
        .groupBy("raw", "normalized")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("m")).cast("bigint")
             .alias("matches_effective"))
    )


def late_changes(changes: DataFrame, grace_days: int = 30) -> DataFrame:
    """Changes entered ``grace_days`` or more after the end of their effective month."""
    month_end = F.add_months(F.trunc("effective_on", "month"), 1)
    limit = F.to_timestamp_ntz(F.date_add(month_end, grace_days))
    return (
        changes.where(F.col("entered_at") >= limit)
        .select("change_id", "effective_on", "entered_at",
                F.datediff(F.to_date("entered_at"), month_end).cast("int").alias("days_late"))
        .dropDuplicates(["change_id"])
    )


def code_variants(*code_columns: DataFrame) -> DataFrame:
    """Canonical company codes spelled several ways across the given one-column frames."""
    codes = reduce(DataFrame.unionByName, [c.toDF("raw") for c in code_columns])
    canon = F.upper(strip_space(F.col("raw")))
    per_raw = (
        codes.where(F.col("raw").isNotNull())
        .groupBy("raw").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("canonical", canon)
        .where(F.col("canonical") != "")
    )
    return (
        per_raw.groupBy("canonical")
        .agg(F.array_sort(F.collect_list("raw")).alias("variants"),
             F.sum("n").cast("bigint").alias("rows"))
        .where(F.size("variants") >= 2)
    )


def version_check(companies: DataFrame) -> DataFrame:
    """Per raw company code: versions, current and open versions, overlapping pairs, ok.

    Periods are [valid_from, valid_to), an open end meaning unbounded; a period that does
    not end after it starts is empty and overlaps nothing. Overlapping pairs are counted
    without pairing rows: among non-empty periods, pairs that do not overlap are those where
    one ends no later than the other starts, found by a running count of period ends in
    time order (ends before starts at equal times).
    """
    code = F.coalesce(F.col("companycode"), F.lit("\u0000null"))
    base = companies.select(
        code.alias("code"), "companycode", "is_current", "valid_from", "valid_to",
        (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))).alias("proper"),
    )
    summary = base.groupBy("code").agg(
        F.first("companycode").alias("companycode"),
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("is_current")).cast("bigint").alias("current"),
        F.count_if(F.col("valid_to").isNull()).cast("bigint").alias("open"),
        F.count_if(F.col("proper")).cast("bigint").alias("proper_n"),
    )
    proper = base.where(F.col("proper"))
    ends = proper.where(F.col("valid_to").isNotNull()).select(
        "code", F.col("valid_to").alias("t"), F.lit(0).alias("kind"), F.lit(1).alias("is_end"))
    starts = proper.select("code", F.col("valid_from").alias("t"), F.lit(1).alias("kind"),
                           F.lit(0).alias("is_end"))
    events = ends.unionByName(starts).withColumn("seq", F.monotonically_increasing_id())
    counted = running_sum(events, ["code"], ["t", "kind", "seq"], "is_end", out="ends_before")
    apart = (
        counted.where(F.col("kind") == 1)
        .groupBy("code").agg(F.sum("ends_before").cast("bigint").alias("apart"))
    )
    out = summary.join(apart, "code", "left").select(
        "companycode", "versions", "current", "open",
        (F.col("proper_n") * (F.col("proper_n") - 1) / 2
         - F.coalesce(F.col("apart"), F.lit(0))).cast("bigint").alias("overlaps"),
    )
    return out.withColumn(
        "ok", (F.col("current") == 1) & (F.col("open") == 1) & (F.col("overlaps") == 0)
    )


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: all rows, rows after removing exact copies, and the difference."""
    parts = []
    for name, df in tables.items():
        total = df.agg(F.count(F.lit(1)).alias("rows"))
        distinct = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(
            total.crossJoin(distinct).select(
                F.lit(name).alias("table_name"), "rows", "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


# Query entry points over a folder of Parquet tables.

def year_month_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw year_month spellings with their canonical month and row counts."""
    return year_month_spellings(read_table(spark, tables_dir, "division_changes"))


def late_division_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Division changes entered more than 30 days after their effective month ended."""
    return late_changes(read_table(spark, tables_dir, "division_changes"), 30)


def companycode_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company codes spelled several ways across the dimension and the change lookup."""
    return code_variants(
        read_table(spark, tables_dir, "dimcompany").select("companycode"),
        read_table(spark, tables_dir, "division_changes").select("companycode"),
    )


def company_version_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version-history check of the company dimension, per raw company code."""
    return version_check(read_table(spark, tables_dir, "dimcompany"))


def exact_duplicate_rows_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicate rows per table, before snapshotting or loading."""
    return duplicate_rows({
        name: read_table(spark, tables_dir, name)
        for name in ("division_changes", "product_puts", "enrollments")
    })


YEAR_MONTH_SPELLINGS_SQL = """
WITH n AS (
  SELECT year_month AS raw, effective_on,
         regexp_replace(year_month, '^\\s+|\\s+$', '', 'g') AS s FROM division_changes),
m AS (
  SELECT raw, effective_on,
    CASE WHEN regexp_matches(s, '^[0-9]{4}-[0-9]{1,2}$')
           AND CAST(split_part(s, '-', 2) AS INT) BETWEEN 1 AND 12
         THEN substr(s, 1, 4) || '-' || lpad(CAST(CAST(split_part(s, '-', 2) AS INT) AS VARCHAR), 2, '0')
         WHEN regexp_matches(s, '^[0-9]{6}$') AND CAST(substr(s, 5, 2) AS INT) BETWEEN 1 AND 12
         THEN substr(s, 1, 4) || '-' || substr(s, 5, 2)
    END AS normalized
  FROM n)
SELECT raw, normalized, count(*) AS rows,
       CAST(count(*) FILTER (WHERE normalized = strftime(effective_on, '%Y-%m')) AS BIGINT)
         AS matches_effective
FROM m GROUP BY raw, normalized
"""

LATE_CHANGES_SQL = """
SELECT DISTINCT change_id, effective_on, entered_at,
  CAST(date_diff('day', CAST(date_trunc('month', effective_on) + INTERVAL 1 MONTH AS DATE),
                 CAST(entered_at AS DATE)) AS INTEGER) AS days_late
FROM division_changes
WHERE entered_at >= CAST(date_trunc('month', effective_on) + INTERVAL 1 MONTH AS TIMESTAMP)
                    + INTERVAL 30 DAY
"""

CODE_VARIANTS_SQL = """
WITH c AS (SELECT companycode AS raw FROM dimcompany
           UNION ALL SELECT companycode FROM division_changes),
r AS (SELECT raw, count(*) AS n, upper(regexp_replace(raw, '^\\s+|\\s+$', '', 'g')) AS canonical
      FROM c WHERE raw IS NOT NULL GROUP BY raw)
SELECT canonical, list_sort(list(raw)) AS variants, CAST(sum(n) AS BIGINT) AS rows
FROM r WHERE canonical <> '' GROUP BY canonical HAVING count(*) >= 2
"""

VERSION_CHECK_SQL = """
WITH s AS (
  SELECT companycode, count(*) AS versions,
         count(*) FILTER (WHERE is_current) AS "current",
         count(*) FILTER (WHERE valid_to IS NULL) AS "open"
  FROM dimcompany GROUP BY companycode),
p AS (
  SELECT a.companycode, count(*) AS pairs
  FROM dimcompany a JOIN dimcompany b
    ON a.companycode IS NOT DISTINCT FROM b.companycode AND a.company_sk < b.company_sk
   AND a.valid_from < coalesce(b.valid_to, TIMESTAMP '9999-12-31')
   AND b.valid_from < coalesce(a.valid_to, TIMESTAMP '9999-12-31')
   AND a.valid_from < coalesce(a.valid_to, TIMESTAMP '9999-12-31')
   AND b.valid_from < coalesce(b.valid_to, TIMESTAMP '9999-12-31')
  GROUP BY a.companycode)
SELECT s.companycode, versions, "current", "open",
       CAST(coalesce(pairs, 0) AS BIGINT) AS "overlaps",
       "current" = 1 AND "open" = 1 AND coalesce(pairs, 0) = 0 AS ok
FROM s LEFT JOIN p ON s.companycode IS NOT DISTINCT FROM p.companycode
"""

DUPLICATE_ROWS_SQL = """
WITH c AS (
  SELECT 'division_changes' AS table_name, (SELECT count(*) FROM division_changes) AS rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM division_changes)) AS distinct_rows
  UNION ALL
  SELECT 'product_puts', (SELECT count(*) FROM product_puts),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM product_puts))
  UNION ALL
  SELECT 'enrollments', (SELECT count(*) FROM enrollments),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM enrollments)))
SELECT table_name, rows, distinct_rows, rows - distinct_rows AS duplicate_rows FROM c
"""


def company_versions_of_changes(changes: DataFrame, companies: DataFrame) -> DataFrame:
    """The company version valid on each change's effective date, and why there is none.

    Codes are compared without surrounding spaces and case. Returns change_id, company_sk,
    company_name and status: ``no_code``, ``unknown_code`` (no such company), ``no_version``
    (none valid that day) or ``found``. Repeated changes count once. Changes and versions are
    merged in time order, so a company with many changes is spread over several tasks.
    """
    code = lambda c: F.nullif(F.translate(F.trim(c), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), F.lit(""))
    versions = companies.select(code(F.col("companycode")).alias("k"), F.col("valid_from").alias("since"),
                                F.col("valid_to").alias("until"), F.col("company_sk").alias("version"))
    points = changes.dropDuplicates(["change_id"]).select(
        code(F.col("companycode")).alias("k"), F.col("effective_on").alias("at"), F.col("change_id").alias("point"))
    known = versions.select("k").distinct().withColumn("known", F.lit(True))
    points = points.join(known, "k", "left")
    without = points.where("known is null").select(
        F.col("point").alias("change_id"), F.lit(None).cast("long").alias("company_sk"), F.lit(None).cast("string").alias("company_name"),
        F.when(F.col("k").isNull(), "no_code").otherwise("unknown_code").alias("status"))
    found = valid_versions(points.where("known").drop("known"), versions)
    names = companies.select(F.col("company_sk").alias("version"), "company_name")
    return found.join(names, "version", "left").select(
        F.col("point").alias("change_id"), F.col("version").alias("company_sk"), "company_name",
        F.when(F.col("version").isNull(), "no_version").otherwise("found").alias("status")).unionByName(without)


def division_changes_company_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company version of every division change on its effective date."""
    return company_versions_of_changes(*[read_table(spark, tables_dir, t) for t in ("division_changes", "dimcompany")])


CHANGE_VERSIONS_SQL = """
WITH c AS (SELECT DISTINCT change_id, effective_on, nullif(upper(trim(companycode, ' ')), '') AS k FROM division_changes),
d AS (SELECT *, nullif(upper(trim(companycode, ' ')), '') AS k FROM dimcompany),
m AS (SELECT c.change_id, d.company_sk, d.company_name,
        row_number() OVER (PARTITION BY c.change_id ORDER BY d.valid_from DESC, d.company_sk DESC) AS nth
      FROM c JOIN d ON c.k = d.k AND d.valid_from <= c.effective_on AND (d.valid_to IS NULL OR d.valid_to > c.effective_on))
SELECT c.change_id, m.company_sk, m.company_name,
  CASE WHEN c.k IS NULL THEN 'no_code' WHEN c.k NOT IN (SELECT k FROM d WHERE k IS NOT NULL) THEN 'unknown_code'
       WHEN m.change_id IS NULL THEN 'no_version' ELSE 'found' END AS status
FROM c LEFT JOIN m ON c.change_id = m.change_id AND m.nth = 1
"""
