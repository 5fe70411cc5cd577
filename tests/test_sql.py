"""Jobs against their SQL statements, run by DuckDB over the same Parquet tables (sf0.001)."""

from pathlib import Path

import pytest

import clickscope
from clickscope.plans import clicks, custom, journeys, text, windows
from clickscope.streaming import keyed as stream_keyed
from oracle import assert_same

SQL = Path(clickscope.__file__).parent / "plans" / "sql"

CASES = [
    (windows.url_view_count, "url_view_count"), (windows.user_window_count, "user_window_count"),
    (windows.window_uv, "window_uv"), (windows.sliding_pv_uv, "sliding_pv_uv"),
    (windows.window_avg_timestamp, "window_avg_timestamp"), (windows.top_url_per_window, "top_url_per_window"),
    (windows.render_url_view_counts, "render_url_view_counts"), (windows.classify_lateness, "classify_lateness"),
    (windows.lateness_summary, "lateness_summary"), (windows.drop_late, "drop_late"),
    (windows.watermark_trace, "watermark_trace"), (windows.with_event_time, "with_event_time"),
    
    
    
    
    
    (clicks.describe_clicks, "describe_clicks"),
    (clicks.url_length, "url_length"), (clicks.write_labelled, "write_labelled"),
    (clicks.partition_custom, "partition_custom"), (clicks.rescale, "rescale"),
    
    
    (text.tokenize, "tokenize"), (text.batch_word_count, "batch_word_count"),
    (custom.flat_map_rows, "url_query_values"), (custom.aggregate_custom, "user_mean_timestamp"),
    (journeys.landing_page_report, "landing_page_report"), (stream_keyed.ingest_delay_report, "ingest_delay_report"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[1] + ":" + c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), (SQL / f"{sql}.sql").read_text(), sf_small)


def test_approximate_counts_stay_within_bounds(spark, sf_mid):
    from oracle import duckdb_result
    est = {r["window_start_ms"]: r["uv_estimate"] for r in windows.approx_window_uv(spark, sf_mid).collect()}
    exact = duckdb_result((SQL / "window_uv.sql").read_text(), sf_mid)
    for ws, uv in zip(exact["window_start_ms"], exact["uv"]):
        assert abs(est[int(ws)] - uv) <= max(2, 0.05 * uv)
    words = text.approx_distinct_words(spark, sf_mid).first()[0]
    n = len(duckdb_result((SQL / "batch_word_count.sql").read_text(), sf_mid))
    assert abs(words - n) <= 0.03 * n
