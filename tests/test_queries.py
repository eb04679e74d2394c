"""Queries over the sample tables: reference SQL, invariants and physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexlog.plans import approximate, behaviour, counts, incremental, ingest, jobs, logs, text, traffic
from support import duck, rows_equal, tables_dir

MODULES = (text, logs, counts, ingest, incremental, traffic)
WITH_SQL = sorted(
    (module.__name__.rsplit(".", 1)[-1], name[: -len("_SQL")].lower())
    for module in MODULES
    for name in dir(module)
    if name.endswith("_SQL") and hasattr(module, name[: -len("_SQL")].lower())
)
BY_NAME = {m.__name__.rsplit(".", 1)[-1]: m for m in MODULES}


@pytest.mark.parametrize("module,name", WITH_SQL)
def test_query_equals_reference_sql(spark, module, name):
    mod = BY_NAME[module]
    d = tables_dir("sf0.01")
    df = getattr(mod, name)(spark, d)
    cursor = duck(d).execute(getattr(mod, f"{name.upper()}_SQL"))
    expected = cursor.fetchall()
    assert [f.name for f in df.schema.fields] == [c[0] for c in cursor.description]
    rows_equal([tuple(r) for r in df.collect()], expected)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_core_queries_on_odd_and_small_tables(spark, scale):
    d = tables_dir(scale)
    con = duck(d)
    for mod, name in [(text, "word_counts"), (logs, "cdn_billing_job"), (logs, "top_domains_job"),
                      (text, "words_of_length_job"), (logs, "dedup_deliveries"), (counts, "merge_saved_counts")]:
        df = getattr(mod, name)(spark, d)
        rows_equal([tuple(r) for r in df.collect()], con.execute(getattr(mod, f"{name.upper()}_SQL")).fetchall())


def test_invariants(spark):
    d = tables_dir("sf0.01")
    words = text.word_counts(spark, d)
    assert words.agg(F.sum("n")).first()[0] == text.tokenize_lines(spark, d).count()
    n_words = text.words_of_length_job(spark, d).first()[0]
    assert text.words_of_length(spark, d).count() == n_words
    by_len = text.words_by_byte_length(spark, d).where(F.col("byte_length").isin(3, 5)).agg(F.sum("n_words")).first()[0]
    assert by_len == n_words
    bill = logs.cdn_billing_job(spark, d)
    assert bill.count() == bill.select("host").distinct().count() == logs.client_host_summary(spark, d).first()[0]
    report = {r.category: r.n for r in ingest.malformed_line_report(spark, d).collect()}
    assert sum(report.values()) == spark.read.parquet(f"{d}/access_lines.parquet").count()
    assert report["ok"] == ingest.ingest_access_logs(spark, d).count()
    dedup = logs.cdn_bill_deduplicated(spark, d).select("host", F.col("served_requests").alias("dedup"))
    assert dedup.join(bill, "host").where(F.col("dedup") > F.col("served_requests")).count() == 0


def test_estimates_within_bounds(spark):
    d = tables_dir("sf0.01")
    exact = text.vocabulary_summary(spark, d).first().n_words
    assert abs(approximate.approx_distinct_words(spark, d).first()[0] - exact) <= 0.05 * exact
    counts_ = dict(map(tuple, text.word_counts(spark, d).collect()))
    total = sum(counts_.values())
    top = approximate.approx_top_words(spark, d).collect()
    assert len(top) <= 100 and len({r.word for r in top}) == len(top)
    assert all(abs(r.n_est - counts_[r.word]) <= total / 1000 for r in top)
    assert {w for w, n in counts_.items() if n > total / 100} <= {r.word for r in top}


def test_behaviour_queries_are_well_formed(spark):
    d = tables_dir("sf0.01")
    langs = behaviour.language_identification(spark, d)
    assert langs.count() == spark.read.parquet(f"{d}/text_lines.parquet").select("doc_path").distinct().count()
    assert {r.language for r in langs.collect()} <= {"tavish", "solnic", "keraic", "mizuan", "unknown"}
    crawlers = behaviour.crawler_detection(spark, d)
    busiest = logs.status_counts_by_host(spark, d).groupBy("host").agg(F.sum("n").alias("n")).orderBy(F.desc("n")).first()
    assert crawlers.where(F.col("host") == busiest.host).first().is_crawler
    clusters = behaviour.host_traffic_clusters(spark, d)
    assert clusters.where("cluster < 0 or cluster > 3").count() == 0
    forecast = behaviour.request_volume_forecast(spark, d)
    assert forecast.where("requests_forecast < 0 or served_bytes_forecast < 0").count() == 0


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_are_jvm_side_with_partial_aggregation(spark):
    d = tables_dir("sf0.01")
    for df in (text.word_counts(spark, d), logs.domain_request_counts(spark, d), logs.hourly_served_usage(spark, d)):
        plan = plan_text(df)
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "partial_count" in plan or "partial_sum" in plan
    top = jobs.top_words(spark.read.parquet(f"{d}/text_lines.parquet"))
    assert "TakeOrderedAndProject" in plan_text(top)
    assert "TakeOrderedAndProject" in plan_text(logs.top_paths(spark, d))
    assert "ReadSchema: struct<log_id:bigint,line:string>" in plan_text(logs.parse_access_log(spark, d))
    assert "ReadSchema: struct<line:string>" in plan_text(logs.domain_request_counts(spark, d))
