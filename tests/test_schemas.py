"""Output column names and types of representative queries."""

from __future__ import annotations

import pytest

from lexlog.plans import approximate, counts, incremental, ingest, logs, text
from support import tables_dir

EXPECTED = [
    (text.top_words_job, "word:string, n:bigint"),
    (text.words_of_length_job, "n_words:bigint"),
    (text.tokenize_lines, "line_id:bigint, pos:int, word:string"),
    (text.top_bigrams, "rank:int, first:string, second:string, n:bigint"),
    (logs.cdn_billing_job, "host:string, served_requests:bigint, served_bytes:bigint, volume_gb:double, cost:double"),
    (logs.parse_request_fields, "log_id:bigint, host:string, event_time:timestamp, method:string, path:string, "
                                "protocol:string, status:int, bytes:bigint"),
    (logs.dedup_deliveries, "source_file:string, line_no:bigint, log_id:bigint, ingested_at:timestamp_ntz, "
                            "line:string, copies:bigint"),
    (logs.daily_bill, "host:string, day:date, served_requests:bigint, served_bytes:bigint, volume_gb:double, "
                      "cost:double"),
    (logs.traffic_spikes, "host:string, hour:timestamp, requests:bigint, mean:double, stddev:double"),
    (ingest.malformed_line_report, "category:string, n:bigint"),
    (counts.reload_saved_counts, "line_id:bigint, kind:string, key:string, n:bigint"),
    (approximate.response_size_percentiles, "host:string, served_requests:bigint, p50:bigint, p95:bigint, p99:bigint"),
    (incremental.incremental_word_counts_upsert, "word:string, n:bigint, n_docs:bigint"),
]


@pytest.mark.parametrize("query,schema", EXPECTED, ids=[q.__name__ for q, _ in EXPECTED])
def test_output_schema(spark, query, schema):
    df = query(spark, tables_dir("sf0.001"))
    assert ", ".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields) == schema
