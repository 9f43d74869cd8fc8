import datetime as dt

from pyspark.sql import functions as F

from syncframe.functions import columns as C


def test_duration_hours_match_python_round_over_a_day_and_beyond(spark):
    df = spark.range(-400, 100000).select(F.col("id").alias("s"))
    got = {r.s: r.h for r in df.select("s", C.duration_hours("s").alias("h")).collect()}
    bad = [s for s, h in got.items() if h != round(s / 3600, 2)]
    assert bad == []


def test_duration_units_edge_values(spark):
    rows = [(0,), (18,), (54,), (90,), (450,), (1350,), (-90,), (59,), (None,)]
    df = spark.createDataFrame(rows, "s bigint")
    out = df.select(C.duration_hours("s").alias("h"), C.duration_minutes("s").alias("m")).collect()
    assert [r.h for r in out] == [0.0, 0.01, 0.01, 0.03, 0.12, 0.38, -0.03, 0.02, 0.0]
    assert [r.m for r in out] == [0, 0, 0, 1, 7, 22, -1, 0, 0]


def test_entry_date_keeps_the_written_date_and_falls_back_to_the_clock(spark):
    df = spark.createDataFrame([("2025-01-15T23:30:00-06:00",), (None,), ("",)], "s string")
    out = df.select(C.entry_date("s", F.to_date(F.lit("2025-07-01"))).alias("d")).collect()
    assert [r.d for r in out] == [dt.date(2025, 1, 15), dt.date(2025, 7, 1), dt.date(2025, 7, 1)]


def test_entry_key_prefers_a_non_empty_underscore_id(spark):
    df = spark.createDataFrame([("", "x"), ("a", "b"), (None, None), ("", None)], "_id string, id string")
    assert [r.k for r in df.select(C.entry_key().alias("k")).collect()] == ["x", "a", "", ""]


def test_tag_names_keep_order_and_blank_missing_names(spark):
    df = spark.createDataFrame([([("a",), (None,)],), (None,)], "tags array<struct<name:string>>")
    assert [r.t for r in df.select(C.tag_names("tags").alias("t")).collect()] == [["a", ""], []]


def test_normalize_strips_unicode_space_and_separators(spark):
    # Made-up addresses padded with tab, no-break space and an information separator.
    df = spark.createDataFrame([(" A@X.io\t",), (" b@y.io\x1c",), ("In ner",)], "e string")
    out = df.select(C.normalize_email("e").alias("n"), C.normalize_name("e").alias("m")).collect()
    assert [r.n for r in out] == ["a@x.io", "b@y.io", "in ner"]
    assert [r.m for r in out] == ["A@X.io", "b@y.io", "In ner"]


def test_first_element_struct_to_json_and_safe_cast(spark):
    df = spark.createDataFrame(
        [([], ("2025-01-02T09:00:00Z", None, None), "7"), (["x"], None, "x")],
        "a array<string>, ti struct<start:string,end:string,duration:bigint>, v string",
    )
    out = df.select(
        C.first_element("a").alias("f"), C.struct_to_json("ti").alias("j"), C.safe_cast("v", "bigint").alias("c")
    ).collect()
    assert out[0].f is None and out[1].f == "x"
    assert out[0].j == '{"start":"2025-01-02T09:00:00Z","end":null,"duration":null}'
    assert out[1].j is None
    assert [r.c for r in out] == [7, None]


def test_parse_instant_honours_offsets(spark):
    df = spark.createDataFrame([("2025-01-15T23:30:00-06:00",), ("bad",)], "s string")
    out = df.select(C.parse_instant("s").alias("t")).collect()
    assert out[0].t == dt.datetime(2025, 1, 16, 5, 30)
    assert out[1].t is None
