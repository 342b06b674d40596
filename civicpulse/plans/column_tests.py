"""Declared column tests over the raw and cleaned tables.

A test suite is a list of ``ColumnTest`` declarations (not null, unique, accepted values,
between, row expression, recency, non-null proportion, column type, row-count range), each
with an optional row condition and a severity.  Evaluation costs one aggregation scan per
table for all row-level tests together, plus one aggregation per uniqueness test (combined
map-side, so a heavily repeated key is reduced before the shuffle); type tests read only the
schema.  The report has one row per test: pass, warn (failed, severity warn) or fail.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.functions.text import ACTOR_CATEGORIES
from civicpulse.plans.clean import clean_events, clean_media_topics, clean_search_trends, econ_monthly
from civicpulse.plans.event_reports import COUNTRY_BOX
from civicpulse.plans.quality import DISORDER_TYPES, EVENT_TYPES, LANGUAGES
from civicpulse.sources.tables import Tables

KINDS = ("not_null", "unique", "accepted_values", "between", "expression", "recency", "not_null_proportion",
         "column_type", "row_count")


@dataclass(frozen=True)
class ColumnTest:
    table: str
    kind: str
    columns: tuple[str, ...] = ()
    values: tuple = ()                 # accepted_values
    low: float | None = None           # between / row_count (inclusive; None = open)
    high: float | None = None
    expr: str | None = None            # expression: SQL predicate every row must satisfy
    where: str | None = None           # row condition: only rows satisfying it are tested
    at_least: float | None = None      # not_null_proportion
    type_name: str | None = None       # column_type, as Spark's simple type string
    max_age_days: int | None = None    # recency of the newest value
    severity: str = "error"

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown test kind {self.kind!r}")
        if self.severity not in ("error", "warn"):
            raise ValueError(f"unknown severity {self.severity!r}")

    @property
    def name(self) -> str:
        cols = ",".join(self.columns)
        base = f"{self.kind}({cols})" if cols else self.kind
        return f"{base} where {self.where}" if self.where else base


def _range(c: Column, low, high) -> Column:
    ok = F.lit(True)
    if low is not None:
        ok = ok & (c >= F.lit(low))
    if high is not None:
        ok = ok & (c <= F.lit(high))
    return ok


def _row_measures(t: ColumnTest, as_of: dt.date) -> tuple[Column, Column, Column]:
    """(failing rows, tested rows, observed value as text) aggregates of a row-level test."""
    cond = F.expr(t.where) if t.where else F.lit(True)
    tested = F.count(F.when(cond, 1))
    c = F.col(t.columns[0]) if t.columns else None
    if t.kind == "not_null":
        bad = c.isNull()
    elif t.kind == "accepted_values":
        bad = c.isNotNull() & ~c.isin(list(t.values))
    elif t.kind == "between":
        bad = c.isNotNull() & ~_range(c, t.low, t.high)
    elif t.kind == "expression":
        bad = ~F.expr(t.expr)
    elif t.kind == "not_null_proportion":
        bad = c.isNull()
    elif t.kind == "recency":
        newest = F.max(F.when(cond, c))
        age = F.datediff(F.lit(as_of), F.to_date(newest))
        failing = F.when(newest.isNull() | (age > t.max_age_days), 1).otherwise(0)
        return failing.cast("long"), tested, F.concat(F.lit("days_old="), F.coalesce(age.cast("string"), F.lit("none")))
    elif t.kind == "row_count":
        n = F.count(F.when(cond, 1))
        return F.when(_range(n, t.low, t.high), 0).otherwise(1).cast("long"), n, F.concat(F.lit("rows="), n.cast("string"))
    else:
        raise ValueError(t.kind)
    failing = F.count(F.when(cond & bad, 1))
    if t.kind == "not_null_proportion":
        share = F.when(tested > 0, (tested - failing) / tested)
        ok = F.coalesce(share >= F.lit(t.at_least), F.lit(False))
        observed = F.concat(F.lit("non_null_share="), F.format_number(share, 4))
        return F.when(ok, 0).otherwise(failing).cast("long"), tested, observed
    return failing.cast("long"), tested, F.concat(F.lit("failing="), failing.cast("string"))


def _row_tests(df: DataFrame, tests: list[ColumnTest], as_of: dt.date) -> DataFrame:
    """All row-level tests of one table in one aggregation, unpivoted to a row per test."""
    aggs, rows = [], []
    for i, t in enumerate(tests):
        failing, tested, observed = _row_measures(t, as_of)
        aggs += [failing.alias(f"_f{i}"), tested.alias(f"_t{i}"), observed.alias(f"_o{i}")]
        rows.append(F.struct(F.lit(i).alias("i"), F.col(f"_f{i}").alias("failing_rows"),
                             F.col(f"_t{i}").cast("long").alias("tested_rows"), F.col(f"_o{i}").alias("observed")))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def _unique_test(df: DataFrame, t: ColumnTest, i: int) -> DataFrame:
    """Rows in key groups that occur more than once (keys with a null part are not tested)."""
    d = df.where(F.expr(t.where)) if t.where else df
    present = F.lit(True)
    for c in t.columns:
        present = present & F.col(c).isNotNull()
    g = d.where(present).groupBy(*t.columns).agg(F.count(F.lit(1)).alias("n"))
    tot = g.agg(F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("f"),
                F.coalesce(F.sum("n"), F.lit(0)).alias("t"), F.count(F.when(F.col("n") > 1, 1)).alias("k"))
    return tot.select(F.lit(i).alias("i"), F.coalesce("f", F.lit(0)).cast("long").alias("failing_rows"),
                      F.col("t").cast("long").alias("tested_rows"),
                      F.concat(F.lit("repeated_keys="), F.col("k").cast("string")).alias("observed"))


def run_column_tests(tables: dict[str, DataFrame], tests: list[ColumnTest], as_of: dt.date | None = None) -> DataFrame:
    """Evaluate ``tests`` against ``tables`` (name -> DataFrame); one report row per test."""
    spark = next(iter(tables.values())).sparkSession
    as_of = as_of or dt.datetime.now(dt.timezone.utc).date()
    parts = []
    schema_rows = []
    for i, t in enumerate(tests):
        if t.table not in tables:
            raise KeyError(f"no table {t.table!r} for test {t.name}")
        if t.kind == "column_type":
            df = tables[t.table]
            actual = dict(df.dtypes).get(t.columns[0])
            schema_rows.append((i, 0 if actual == t.type_name else 1, 0, f"type={actual}"))
    by_table: dict[str, list[int]] = {}
    for i, t in enumerate(tests):
        if t.kind not in ("column_type", "unique"):
            by_table.setdefault(t.table, []).append(i)
    for name, idx in by_table.items():
        part = _row_tests(tables[name], [tests[i] for i in idx], as_of)
        remap = F.element_at(F.array(*[F.lit(i) for i in idx]), F.col("i") + 1)
        parts.append(part.select(remap.alias("i"), "failing_rows", "tested_rows", "observed"))
    for i, t in enumerate(tests):
        if t.kind == "unique":
            parts.append(_unique_test(tables[t.table], t, i))
    if schema_rows:
        parts.append(spark.createDataFrame(schema_rows, "i int, failing_rows long, tested_rows long, observed string"))
    results = parts[0]
    for p in parts[1:]:
        results = results.unionByName(p)
    decl = spark.createDataFrame(
        [(i, t.table, t.name, ",".join(t.columns), t.severity) for i, t in enumerate(tests)],
        "i int, table_name string, test_name string, column_name string, severity string")
    status = (F.when(F.col("failing_rows") == 0, "pass").when(F.col("severity") == "warn", "warn").otherwise("fail"))
    return F.broadcast(decl).join(results, "i").select(
        "table_name", "test_name", "column_name", "severity", status.alias("status"),
        "failing_rows", "tested_rows", "observed").orderBy("table_name", "test_name")


def _t(table, kind, *columns, **kw) -> ColumnTest:
    return ColumnTest(table, kind, tuple(columns), **kw)


LAT_LO, LAT_HI, LON_LO, LON_HI = COUNTRY_BOX
ACTOR_CATEGORY_NAMES = tuple(sorted(set(ACTOR_CATEGORIES.values()) | {"other"}))

# The declared suite: what the raw tables promise and what the cleaned layer guarantees.
DEFAULT_TESTS = [
    _t("conflict_events", "not_null", "event_type"),
    _t("conflict_events", "not_null", "timestamp"),
    _t("conflict_events", "not_null_proportion", "event_id_cnty", at_least=0.95, severity="warn"),
    _t("conflict_events", "row_count", low=1),
    _t("clean_events", "not_null", "event_id_cnty"),
    _t("clean_events", "unique", "event_id_cnty"),
    _t("clean_events", "not_null", "event_date"),
    _t("clean_events", "not_null", "year"),
    _t("clean_events", "between", "year", low=2015, high=2030),
    _t("clean_events", "not_null", "disorder_type"),
    _t("clean_events", "accepted_values", "disorder_type", values=tuple(DISORDER_TYPES)),
    _t("clean_events", "accepted_values", "event_type", values=tuple(EVENT_TYPES)),
    _t("clean_events", "between", "latitude", low=LAT_LO, high=LAT_HI, where="latitude <> 0", severity="warn"),
    _t("clean_events", "between", "longitude", low=LON_LO, high=LON_HI, where="longitude <> 0", severity="warn"),
    _t("clean_events", "between", "fatalities", low=0, high=10000),
    _t("clean_events", "between", "event_month", low=1, high=12),
    _t("clean_events", "between", "event_quarter", low=1, high=4),
    _t("clean_events", "accepted_values", "actor_category", values=ACTOR_CATEGORY_NAMES),
    _t("clean_events", "expression", "has_fatalities", expr="has_fatalities = (fatalities > 0)"),
    _t("clean_events", "expression", "is_peaceful_protest", expr="NOT is_peaceful_protest OR event_type = 'Protests'"),
    _t("clean_events", "column_type", "event_date", type_name="date"),
    _t("clean_events", "column_type", "latitude", type_name="double"),
    _t("clean_events", "recency", "event_date", max_age_days=365, severity="warn"),
    _t("clean_events", "row_count", low=1),
    _t("clean_search_trends", "not_null", "event_date"),
    _t("clean_search_trends", "not_null", "search_term"),
    _t("clean_search_trends", "not_null", "trend_score"),
    _t("clean_search_trends", "between", "trend_score", low=0, high=100),
    _t("clean_search_trends", "accepted_values", "search_language", values=tuple(LANGUAGES)),
    _t("clean_search_trends", "unique", "geography", "event_date", "search_term"),
    _t("clean_search_trends", "column_type", "trend_score", type_name="bigint"),
    _t("clean_media_topics", "not_null", "article_date"),
    _t("clean_media_topics", "not_null", "topic"),
    _t("clean_media_topics", "not_null_proportion", "article_count", at_least=0.99),
    _t("clean_media_topics", "between", "article_count", low=0, high=1_000_000),
    _t("clean_media_topics", "between", "avg_tone", low=-10, high=10),
    _t("clean_media_topics", "column_type", "topic", type_name="string"),
    _t("econ_monthly", "not_null", "event_month"),
    _t("econ_monthly", "unique", "event_month"),
    _t("econ_monthly", "between", "month_of_quarter", low=1, high=3),
    _t("econ_monthly", "expression", "unemployment_rate", expr="unemployment_rate >= 0"),
]


def schema_tests_report(t: Tables, tests: list[ColumnTest] | None = None, as_of: dt.date | None = None) -> DataFrame:
    raw = t.conflict_events
    tables = {
        "conflict_events": raw,
        "clean_events": clean_events(raw),
        "clean_search_trends": clean_search_trends(t.search_trends),
        "clean_media_topics": clean_media_topics(t.media_topics),
        "econ_monthly": econ_monthly(t.econ_quarterly),
    }
    return run_column_tests(tables, tests or DEFAULT_TESTS, as_of)


def schema_tests_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return schema_tests_report(Tables(spark, base_dir))
