"""File sinks, generators and the CSV source table."""

import os

from pyspark.sql import functions as F
from clickscope.sources.generate import URLS, USERS, generate_clicks, generate_ints
from clickscope.sources.lines import declare_csv_source


def test_generators_repeat_and_cover_values(spark):
    a = generate_clicks(spark, 2000, seed=3, partitions=4)
    b = generate_clicks(spark, 2000, seed=3, partitions=7)
    assert a.exceptAll(b).count() == 0
    assert {r["user"] for r in a.select("user").distinct().collect()} == set(USERS)
    assert {r["url"] for r in a.select("url").distinct().collect()} == set(URLS)
    placed = generate_ints(spark, 8, 2, sequence=True).select("value", F.spark_partition_id().alias("p")).collect()
    assert all(r["p"] == r["value"] % 2 for r in placed)


def test_csv_source_table(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    # The click log's CSV layout: a space after each comma, no final newline.
    (folder / "clicks.csv").write_text("Mary, ./home, 1000\nBob, \"./a,b\", 2000\nbad, row, x")
    t = declare_csv_source(spark, "csv_src_db", "clicks", str(folder))
    got = sorted((r["user_name"], r["url"], r["ts"]) for r in t.collect())
    assert got == [("Bob", "./a,b", 2000), ("Mary", "./home", 1000), ("bad", "row", None)]


def test_namespaced_table_follows_its_folder(spark, sf_small, sf_mid):
    from clickscope.plans import clicks
    small = clicks.namespaced_table(spark, sf_small, database="ns_db").count()
    assert clicks.namespaced_table(spark, sf_small, database="ns_db").count() == small
    assert clicks.namespaced_table(spark, sf_mid, database="ns_db").count() > small
    assert os.path.exists(os.path.join(sf_small, "click_events.parquet"))
