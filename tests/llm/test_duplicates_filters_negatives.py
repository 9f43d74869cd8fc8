"""Exact duplicates, overlapping filters and hard negatives against plain versions."""

import hashlib
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from syncframe.llm import exact_duplicates as duplicates
from syncframe.llm import hard_negatives as negatives
from syncframe.llm.filter_audit import document_filter_interactions, failure_counts, filter_interactions
from syncframe.llm.vector_search import integer_vector
from syncframe.sinks.tables import TableStore

LONG = "Long text, 長い \t" * 30_000


def _rows(tmp_path, spark, name, rows, schema, files=1):
    path = str(tmp_path / f"{name}.parquet")
    for i in range(files):
        spark.createDataFrame(rows[i::files], schema).coalesce(1).write.mode("append").parquet(path)
    return path


# Made-up documents: nulls, white space, repeated rows and ids, one text that most share, two long ones that differ at the end.
DOCS = [(1, None, "en"), (2, "", "en"), (3, " ", "de"), (4, "\n\t ", "de"), (5, "a  b", None), (6, "a\nb ", ""), (None, "a b", "en"),
        (7, "a b", "en"), (7, "a b", "en"), (7, "b a", "fr"), (None, "nobody's", "en"), (None, "nobody's", "en")]
DOCS += [(i, "the same everywhere", "en") for i in range(400, 100, -1)] + [(8, LONG, "en"), (9, LONG + "!", "en"), (10, LONG, "de")]


def _expected_duplicates(rows):
    groups = {}
    for doc_id, text, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    out = Counter()
    for text, ids in groups.items():
        keep = min(ids, key=lambda i: (i is None, i))
        for n, i in enumerate(sorted(ids, key=lambda i: (i is None, i))):
            out[i, keep, len(ids), n == 0, hashlib.sha256(text.encode()).hexdigest()] += 1
    return out


@pytest.mark.parametrize("lanes", [duplicates.LANES, ((2_147_483_647, 1), (2_147_483_629, 1))])
def test_equal_texts_are_found_also_under_colliding_fingerprints(spark, lanes):
    # With a base of 1 a hash only adds the bytes up, so "a b" and "b a" collide.
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, row string").repartition(5)
    found = duplicates.exact_duplicates(docs, lanes, huge=duplicates.CHUNK * 2)
    assert Counter(map(tuple, found.collect())) == _expected_duplicates(DOCS)
    assert duplicates.exact_duplicates(docs.limit(0), lanes).count() == 0


def test_chunk_hashes_add_up_to_the_hash_of_the_whole():
    data = np.random.default_rng(5).integers(0, 256, 1000).astype(np.uint8).tobytes()
    for prime, base in duplicates.LANES:
        whole = sum(b * pow(base, i, prime) for i, b in enumerate(data)) % prime
        parts = [duplicates.chunk_hash(data[a:z], a, prime, base) for a, z in ((0, 10), (10, 700), (700, 1000))]
        assert sum(parts) % prime == whole


def _expected_interactions(docs, labels):
    known = {}
    for i, quality, toxic in labels:
        good, bad = known.get(i, (0, 0))
        known[i] = (good or int(quality == 1), bad or int(toxic == 1))
    known.pop(None, None)
    least = {}
    for i, text, _ in docs:
        least[text or ""] = min(least.get(text or "", 2**63), 2**63 if i is None else i)
    out, shapley = {}, Counter()
    for i, text, lang in docs:
        text, (good, bad) = text or "", known.get(i, (0, 0))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": least[text] < (2**63 if i is None else i),
        }
        for order in permutations("ABCDE"):
            gone = False
            for step, f in enumerate(order, 1):
                row = out.setdefault((lang or "", "".join(order), step), [0] * 6)
                removed = fails[f] and not gone
                row[0] += not (fails[f] or gone)
                row[1] += removed
                row[2] += fails[f] and gone
                row[3] += fails[f] and sum(fails.values()) == 1
                row[4] += removed and good
                row[5] += removed and bad
                shapley[lang or "", f] += removed
                gone = gone or fails[f]
    return {(*key, *row, shapley[key[0], key[1][key[2] - 1]]) for key, row in out.items()}


WORDY = " ".join(f"word{i}" for i in range(250))
LABELS = [(1, 1, 0), (8, 0, 1), (8, 1, None), (150, None, 1), (None, 1, 1), (900, 1, 0), (901, 0, 0)]
JUDGED = [(i, t, lang) for i, t, lang in DOCS if t is None or len(t) < 100] + [
    (900, WORDY, "en"), (901, WORDY, "en"), (902, WORDY + " #", "en"), (903, WORDY, "de"), (899, WORDY, None), (904, "A B " * 300, "de")
]


def test_filters_are_counted_alike_in_any_order_of_arrival(spark, tmp_path):
    docs = _rows(tmp_path, spark, "documents", JUDGED, "doc_id long, text string, lang string", files=3)
    _rows(tmp_path, spark, "labels", LABELS, "doc_id long, quality int, toxic int")
    expected = _expected_interactions(JUDGED, LABELS)
    assert {tuple(r) for r in document_filter_interactions(spark, str(tmp_path), files_per_batch=1).collect()} == expected

    # Smaller ids that arrive after a stop take the place of those counted before.
    late = [(0, WORDY, "fr"), (2, "the same everywhere", "de")]
    labels = spark.read.parquet(str(tmp_path / "labels.parquet"))

    def counted():
        stream = spark.readStream.schema("doc_id long, text string, lang string").parquet(docs)
        return filter_interactions(failure_counts(stream, labels, TableStore(spark, str(tmp_path / "audit")), str(tmp_path / "progress")))

    assert {tuple(r) for r in counted().collect()} == expected
    _rows(tmp_path, spark, "documents", late, "doc_id long, text string, lang string")
    assert {tuple(r) for r in counted().collect()} == _expected_interactions(JUDGED + late, LABELS)


def test_no_documents_give_no_parts(spark, tmp_path):
    _rows(tmp_path, spark, "documents", [], "doc_id long, text string, lang string")
    _rows(tmp_path, spark, "labels", [], "doc_id long, quality int, toxic int")
    assert document_filter_interactions(spark, str(tmp_path)).count() == 0


def test_hard_negatives_match_all_products(spark, monkeypatch):
    monkeypatch.setattr(negatives, "PACK", 90)
    monkeypatch.setattr(negatives, "ANCHORS", 2)
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(500, 9)) + draw.normal(size=(5, 9))[np.arange(500) % 5]).round(1).tolist()
    labels = [int(x) for x in draw.integers(0, 4, 500)]
    vectors[50:250] = [vectors[100]] * 200
    vectors[3], vectors[4], vectors[6], labels[7] = None, [1.0, None] + [0.0] * 7, [float("nan")] * 9, None
    vectors[8] = [1.0, 2.0]
    rows = [*zip(range(500), labels, vectors), (None, 1, vectors[0]), (400, labels[400], vectors[400])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("score", F.lit("other"))
    table = table.withColumn("vector", integer_vector(F.col("embedding"), 256))
    found = {tuple(r) for r in negatives.hard_negatives(table, table.where("vec_id % 100 = 0"), 3, 4).collect()}

    own = {i: np.floor(256 * np.array(v)).astype(int) for i, v in enumerate(vectors) if i not in (3, 4, 6, 7, 8)}
    expected = set()
    for a in range(0, 500, 100):
        ranked = sorted((-int(own[a] @ v), i) for i, v in own.items() if i != a)
        for s, p in [x for x in ranked if labels[x[1]] == labels[a]][:3]:
            below = [(t, i) for t, i in ranked if labels[i] != labels[a] and 30 * -s <= 100 * -t <= 90 * -s][:4]
            expected |= {(a, p, rank, i, -s, -t) for rank, (t, i) in enumerate(below, 1)}
    assert found == expected and len(found) > 40
    assert negatives.hard_negatives(table.limit(0), table, 3, 4).count() == 0


def test_copies_of_vectors_are_never_broadcast(spark, monkeypatch):
    monkeypatch.setattr(negatives, "PACK", 20)
    monkeypatch.setattr(negatives, "ANCHORS", 5)
    rows = [(i, i % 3, [i % 7, i % 11]) for i in range(200)]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>")
    packs = vectors.withColumn("slot", F.col("vec_id") % 10).groupBy("slot").applyInArrow(
        negatives._packed, "slot bigint, dims int, ids binary, labels binary, columns binary"
    )
    met = negatives._best_in_packs(packs, vectors.where("vec_id % 10 = 0"), 10, 3, None)
    plan = met._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert met.count() == 20 * 10 * 3
