"""The daily run continues a store; syncs and checks leave their side tables behind."""

import pytest
from pyspark.sql import functions as F
from syncframe.jobs import sync
from syncframe.operators.merge import merge_upsert
from syncframe.sources.landed import Landing


@pytest.fixture
def two_runs(spark, sf_small, tmp_path):
    """Land the first two pulls of four feeds, one after the other."""
    source = Landing(spark, sf_small)
    dates = [r.d for r in source.people.select(F.to_date("pulled_at").alias("d")).distinct().orderBy("d").limit(2).collect()]
    feeds = [("people", "/people", "planning", False), ("clients", "/clients", "pages", False),
             ("time_entries", "/report", "tracker", False), ("old", "/old", None, True)]
    spark.createDataFrame(feeds, "name string, path string, source string, retired boolean").write.parquet(f"{tmp_path}/feeds.parquet")

    def land(run):
        for table in ("people", "projects", "time_entries", "collection_pages"):
            rows = source.read(table).where(F.to_date("pulled_at") == dates[run])
            if table == "collection_pages":
                rows = rows.where("collection = 'clients'")
            rows.write.mode("append").parquet(f"{tmp_path}/{table}.parquet")

    return str(tmp_path), land


def test_a_column_without_values_takes_the_type_of_its_first_real_ones(spark):
    target = spark.createDataFrame([(1, None)], "id long, updatedAt string")
    staged = spark.sql("select 2L as id, timestamp'2025-01-01' as updatedAt")
    assert dict(merge_upsert(target, staged, "id", conform=True).dtypes)["updatedAt"] == "timestamp"


def test_metrics_stand_beside_the_synced_entries(spark, two_runs):
    folder, land = two_runs
    land(0)
    result = sync.sync_time_entries_with_metrics(spark, folder)
    assert set(result.metrics) == {"profile", "match_rates", "reconciliation"}
    assert result.metrics["profile"].first().total_entries >= result.target.count() > 0
