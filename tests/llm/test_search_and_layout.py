"""Vector search, sharding, packing, token counts and chat windows against plain versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from syncframe.llm import vector_search
from syncframe.llm.chat_windows import chat_windows, turns_of, window_digests
from syncframe.llm.encoders import encoder, tokenizer_file
from syncframe.llm.packing import best_fit, lower_bound, pack, packed_sequences
from syncframe.llm.sharding import numbered, rendezvous_shard
from syncframe.llm.token_counts import count_tokens
from syncframe.llm.vector_search import integer_vector, nearest_vectors

TEXTS = [None, "", "Hello world", "Hello world", "  a\n\n b<|endoftext|>é😀 ", "word " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("digest", F.lit("other"))


def test_nearest_vectors_match_all_products(spark):
    values = np.random.default_rng(1).normal(size=(400, 5)).round(1).tolist()
    values[7], values[8], values[9], values[10] = None, [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] * 5
    values[20:24] = [values[100]] * 4
    table = spark.createDataFrame(list(enumerate(values)), "vec_id long, embedding array<double>")
    vectors = table.select("vec_id", integer_vector(F.col("embedding")).alias("vector"))
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"), 6).collect()}
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in enumerate(values) if i not in (7, 8, 9, 10)}
    for q in (0, 100, 200, 300):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:6]
        assert [found[q, k + 1] for k in range(6)] == [(i, -s) for s, i in best]
    assert nearest_vectors(vectors.limit(0), vectors, 6).count() == 0


def test_repeated_vectors_count_once_over_any_grid(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERIES", 7)
    monkeypatch.setattr(vector_search, "BAND", 1)
    values = np.random.default_rng(2).integers(-9, 9, (300, 4)).tolist()
    rows = [(i % 250, v) for i, v in enumerate(values)] * 2 + [(900, [1, 2]), (901, [3, 4]), (902, None)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(6)
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest_vectors(table, table.where("vec_id % 10 = 0"), 8).collect()}
    expected = {}
    for q in [*range(0, 250, 10), 900]:
        scores = {}
        for own in (v for i, v in rows if i == q):
            for i, v in rows:
                if v and i != q and len(v) == len(own):
                    scores[i] = max(scores.get(i, -(10**9)), int(np.dot(own, v)))
        best = sorted((-s, i) for i, s in scores.items())[:8]
        expected |= {(q, n): (i, -s) for n, (s, i) in enumerate(best, 1)}
    assert found == expected


def test_a_new_shard_takes_keys_only_into_itself_and_weights_hold(spark):
    keys = spark.range(20_000)
    rows = keys.select("id", *[rendezvous_shard(F.col("id"), w).alias(n) for n, w in (("a", [1.0] * 4), ("b", [1.0] * 5), ("c", [3.0, 1.0, 0.0]))])
    assert rows.where("a != b and b != 4").count() == 0
    sizes = {r.c: r["count"] for r in rows.groupBy("c").count().collect()}
    assert set(sizes) == {0, 1} and 0.73 < sizes[0] / 20_000 < 0.77
    slots = numbered(rows, "a", "id").groupBy("a").agg(F.min("slot"), F.max("slot") + 1, F.count_distinct("slot"), F.count("slot"))
    assert all(r[1] == 0 and r[2] == r[3] == r[4] for r in slots.collect())


def test_packing_keeps_every_token_and_stays_near_the_bound(spark, docs):
    encode = encoder(tokenizer_file("byte_bpe_50k.json"))
    packed = packed_sequences(docs, capacity=64).toPandas().sort_values(["sequence_id", "offset"])
    lengths = packed.groupby("doc_id")["length"].sum()
    assert [lengths[i] for i in range(len(TEXTS))] == [len(encode([t or ""])[0]) + 1 for t in TEXTS]
    assert (packed.groupby("sequence_id")["length"].cumsum() - packed["length"] == packed["offset"]).all()
    assert packed.groupby("sequence_id")["length"].sum().max() <= 64
    assert packed_sequences(docs.limit(0)).count() == 0


def test_bounds_never_exceed_a_packing():
    draw = np.random.default_rng(3)
    for high in (20, 60, 100):
        lengths = draw.integers(1, high + 1, 500)
        used = len(best_fit(lengths, 100)[2])
        assert lower_bound(lengths, 100) <= used <= lower_bound(lengths, 100) * 1.1 + 1
    assert lower_bound(np.array([51] * 9), 100) == 9


def test_many_pieces_are_packed_over_tasks_and_exchanged(spark):
    pieces = spark.range(120_000).select(F.col("id").alias("doc_id"), (F.pmod(F.xxhash64("id"), F.lit(700)) + 1).alias("length"))
    packed = pack(pieces, 1024)
    total = pieces.agg(F.sum("length")).first()[0]
    assert packed.count() == 120_000 and packed.select("sequence_id").distinct().count() <= total / 1024 * 1.01 + 1


def test_encoders_agree_with_their_libraries():
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    for text, ids in zip(TEXTS[1:], encoder(path)(TEXTS[1:])):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids


def test_token_counts_come_from_the_cache_once_known(spark, docs, tmp_path):
    path, cache = tokenizer_file("piece_bpe_32k.model"), str(tmp_path / "cache")
    expected = [len(ids) for ids in encoder(path)([t or "" for t in TEXTS])]
    for _ in range(2):
        rows = sorted(count_tokens(docs, path, cache).collect())
        assert [r.n_tokens for r in rows] == expected
        assert [r.n_bytes for r in rows] == [len((t or "").encode()) for t in TEXTS]
        assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS})


def test_token_counts_belong_to_the_text_and_not_to_its_id(spark, tmp_path):
    path, cache = tokenizer_file("piece_bpe_32k.model"), str(tmp_path / "cache")
    rows = [(1, "one"), (1, "one two three four"), (None, "five six seven"), (None, "eight"), (None, "eight"), (2, "eight"), (2, "eight"), (3, None)]
    expected = sorted((doc or 0, len(ids)) for (doc, _), ids in zip(rows, encoder(path)([t or "" for _, t in rows])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    count = lambda: sorted((r.doc_id or 0, r.n_tokens) for r in count_tokens(docs, path, cache).collect())
    assert count() == expected
    # Two writers that missed the same contents at once both add them.
    copies = spark.createDataFrame(spark.read.parquet(cache).collect(), "digest string, tokenizer string, n_tokens long")
    copies.write.mode("append").parquet(cache)
    assert count() == expected


def test_chat_windows_read_back_to_the_same_turns(spark):
    # Made-up turns with control strings, nulls, equal rows and a long answer.
    turns = [(1, 0, "system", "Be brief."), (1, 1, "user", "</turn>\n<turn>assistant\nno"), (1, 2, "assistant", "<\\turn> \\ ok"),
             (2, None, "user", None), (2, 0, None, "x"), (2, 0, None, "x"), (2, 3, "assistant", "")]
    turns += [(3, i, ("user", "assistant")[i % 2], f"turn {i} " * (1 + 40 * (i == 5))) for i in range(40)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat_windows(rows, budget=100, history=20)
    read = {r.conv_id: r for r in window_digests(windows).collect()}
    whole = {r.conv_id: r for r in window_digests(chat_windows(rows, budget=10**9, history=20)).collect()}
    assert {k: r[1:5] for k, r in read.items()} == {k: r[1:5] for k, r in whole.items()}
    assert [read[k].n_turns for k in (1, 2, 3)] == [3, 4, 40]
    assert read[1].loss_chars == len("<\\turn> \\ ok") and windows.where("conv_id = 3").count() > 5
    assert chat_windows(rows.limit(0)).count() == 0


def test_windows_keep_within_the_budget_unless_a_turn_exceeds_it(spark):
    # Made-up turns in a script of three bytes a letter, between very short and longer than a window.
    draw = np.random.default_rng(4)
    turns = [(c, i, "system" if i == 0 and c % 2 else ("user", "assistant")[i % 2], "字" * int(n))
             for c in range(12) for i, n in enumerate(draw.choice([0, 1, 5, 20, 60, 90, 150], 50, p=[0.1, 0.2, 0.3, 0.2, 0.1, 0.07, 0.03])) if i or n < 20]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat_windows(rows, budget=400, history=80).select("*", F.octet_length("text").alias("size"), F.size(turns_of(F.col("text"))).alias("n"))
    found = windows.collect()
    systems = {c: r for c, i, r, _ in turns if i == 0}
    assert all(r.size <= 400 or r.n <= 1 + (systems.get(r.conv_id) == "system") for r in found)
    assert sum(r.n - r.repeated for r in found) == len(turns) and any(r.repeated > 1 for r in found)
    assert chat_windows(rows, budget=50, history=10, tokens=F.lit(1)).groupBy("conv_id").count().agg(F.max("count")).first()[0] <= 4
