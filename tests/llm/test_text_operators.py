"""Text operators against brute force on small made-up documents."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from syncframe.llm import decontamination
from syncframe.llm.decontamination import benchmark_hits
from syncframe.llm.language import identify, train
from syncframe.llm.near_duplicates import deduplicated, near_duplicate_groups
from syncframe.llm.personal_data import document_personal_data, personal_data
from syncframe.llm.repeated_lines import repeated_lines, without_repeated_lines

DRAW = random.Random(5)
WORDS = ["".join(DRAW.choices("abcdefgh", k=DRAW.randint(2, 7))) for _ in range(300)]


def prose(n):
    return " ".join(DRAW.choices(WORDS, k=n))


def varied(text, changes):
    words = text.split(" ")
    for _ in range(changes):
        words[DRAW.randrange(len(words))] = DRAW.choice(WORDS)
    return " ".join(words)


def components(ids, linked):
    root = {i: i for i in ids}
    def find(i):
        return i if root[i] == i else find(root[i])
    for a in ids:
        for b in ids:
            if a < b and find(a) != find(b) and linked(a, b):
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {i: find(i) for i in ids}


def table(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return rows.withColumns({c: F.lit(1) for c in ("id", "key", "root", "hub")})


def test_near_duplicate_groups_match_all_pairs(spark):
    base = prose(120)
    texts = [None, "", "  ", "one", "ONE", "a b c", prose(80), *[varied(base, DRAW.randint(0, 4)) for _ in range(70)], base, base]
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(table(spark, texts), 85).collect()}
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    near = lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    roots = components(range(len(texts)), near)
    assert found == {i: (len(sets[i]), r, i == r) for i, r in roots.items()}
    assert deduplicated(table(spark, texts), 85).count() == len(set(roots.values()))
    assert near_duplicate_groups(table(spark, texts).limit(0)).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_repeated_lines_match_all_edit_distances(spark):
    base, lines = prose(6)[:40], []
    for _ in range(60):
        line = list(base)
        for _ in range(DRAW.randint(0, 3)):
            place = DRAW.randrange(len(line))
            line[place : place + DRAW.randint(0, 1)] = DRAW.choice(["", "x", "é"])
        lines.append("".join(line))
    texts = [None, "", "short", "short", *["\n".join(lines[i : i + 3]) for i in range(0, 60, 3)], "shorn\n\n \n", "\n \n"]
    placed = [(d, n, line) for d, t in enumerate(texts) for n, line in enumerate((t or "").split("\n")) if line.strip()]
    alike = lambda a, b: a == b or min(len(a), len(b)) >= 20 and edits(a, b) <= 2
    roots = components(range(len(placed)), lambda a, b: alike(placed[a][2], placed[b][2]))
    expected = {}
    for i, (doc, number, _) in enumerate(placed):
        if roots[i] != i:
            expected.setdefault(doc, []).append(number)
    assert {r.doc_id: r.lines for r in repeated_lines(table(spark, texts)).collect()} == expected
    kept = {r.doc_id: r.text for r in without_repeated_lines(table(spark, texts)).collect()}
    assert kept[0] is None and kept[1] == "" and kept[2] == "short" and 3 not in kept
    assert kept[24] == texts[24] and kept[25] == texts[25]
    assert repeated_lines(table(spark, texts).limit(0)).count() == 0


def test_documents_of_repeated_lines_are_dropped_with_their_short_and_blank_lines(spark):
    long = prose(12)
    texts = [f"{long}\n\nLes.", f"{long}\n\nLes.", f"Les.\n \n\t\n{long}\n", f"{long}\nLas."]
    kept = {r.doc_id: r.text for r in without_repeated_lines(table(spark, texts)).collect()}
    assert kept == {0: texts[0], 3: "Las."}


@pytest.mark.parametrize("pass_bytes", [10**6, 150])
def test_benchmark_hits_match_a_walk_over_all_windows(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(decontamination, "PASS_BYTES", pass_bytes)
    items = [(1, prose(30)), (2, prose(15)), (3, "Zwei Wörter"), (4, ""), (5, None), (1, prose(14)), (None, prose(20))]
    long = items[0][1].split()
    texts = [None, "", prose(50), items[0][1].upper(), "zwei--WöRTER zwei", " ".join(long[3:15]), ", ".join(long[3:17]),
             f"{prose(9)} {items[1][1]} {items[1][1]} {items[6][1]}"]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    expected = {}
    for doc, text in enumerate(texts):
        words, hit, found = split(text), set(), set()
        for item, body in items:
            body = split(body)
            for i in range(max(1, len(body) - 12)) if body else ():
                window = body[i : i + 13]
                for j in range(len(words) - len(window) + 1):
                    if words[j : j + len(window)] == window:
                        hit |= set(range(j, j + len(window)))
                        found |= {str(item)} if item else set()
        expected[doc] = (len(words), len(hit), sorted(found))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = benchmark_hits(table(spark, texts), benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.items) for r in rows} == expected
    cut = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans] for r in rows}
    assert cut[3] == [texts[3]] and cut[6] == [texts[6]] and cut[4] == ["zwei--WöRTER"]
    assert {r.n_hit for r in benchmark_hits(table(spark, texts), benchmark.limit(0)).collect()} == {0}
    same_id = table(spark, texts + texts[3:5]).withColumn("doc_id", F.when(F.col("text") != texts[3], 1))
    found = sorted((r.n_words, r.n_hit, r["items"]) for r in benchmark_hits(same_id, benchmark).collect())
    assert found == sorted([*expected.values(), expected[3], expected[4]])


def test_languages_are_told_apart_on_held_out_texts(spark):
    parts = {"aa": ["ba", "lo", "mi", "tan"], "bb": ["sch", "ung", "ein", "ä"], "cc": ["que", "ó", "ci", "lo"]}
    write = lambda lang, n: " ".join("".join(DRAW.choices(parts[lang], k=3)) for _ in range(n))
    rows = [(write(lang, 40), lang) for lang in parts for _ in range(30)] + [(None, "aa"), ("x", None)]
    models = train(spark.createDataFrame(rows, "text string, lang string"))
    texts = [write(lang, 25) for lang in parts for _ in range(20)] + [None, "", "12 ... 3", "xqzjw kqvxz wwjkx zzxqk " * 5]
    found = {r.doc_id: r for r in identify(table(spark, texts), models).collect()}
    right = sum(found[i].lang_pred == lang for i, lang in enumerate(lang for lang in parts for _ in range(20)))
    assert right >= 58 and all(0 <= r.score <= 1 for r in found.values())
    assert [found[i].lang_pred for i in (60, 61, 62)] == ["und"] * 3
    assert not any(found[i].accepted for i in (60, 61, 62, 63)) and found[0].accepted
    empty = train(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in identify(table(spark, texts), empty).collect()} == {"und"}


def test_texts_in_a_language_that_was_never_learned_are_rejected(spark):
    # All three have the same letters and syllables, but each has its own words.
    syllables = [a + b for a in "bcdfghjklmnpqrstvwxz" for b in "aeiou"]
    parts = {lang: ["".join(DRAW.choices(syllables, k=3)) for _ in range(60)] for lang in ("aa", "bb", "cc")}
    write = lambda lang, n: " ".join(DRAW.choices(parts[lang], k=n))
    models = train(spark.createDataFrame([(write(lang, 40), lang) for lang in ("aa", "bb") for _ in range(40)], "text string, lang string"))
    texts = [write(lang, n) for lang in parts for n in (10, 25, 200) for _ in range(10)]
    accepted = [r.accepted for r in identify(table(spark, texts), models).orderBy("doc_id").collect()]
    assert all(accepted[:60]) and not any(accepted[60:])


def test_rare_ngrams_count_however_large_the_corpus_is(spark):
    rare = "quick brown fox jumps over"
    rows = [("lo mi " * 500_000, "aa"), (rare, "aa"), ("sch ung ein " * 10, "bb")]
    models = train(spark.createDataFrame(rows, "text string, lang string"))
    found = identify(table(spark, [rare]), models).first()
    assert found.lang_pred == "aa" and found.entropy < 1.5


def test_personal_data_by_format_and_by_introduction(spark):
    # Made-up addresses and numbers.
    texts = [None, "", "a@b.c_d@e.f x.y@z", "1.2.3.4.5.6.7.8 300.1.1.1", "4111 1111-1111 1111 and 4111111111111112",
             "é😀 +1 (301) 555-0346", "9" * 20_000 + "@" + "a" * 20_000 + ".b" * 5_000,
             "contact: joe@x.org contact: ann@x.org contact: +1 301 555 0346 contact: bob@x.org contact: user#4711 for 12 more"]
    found = sorted((r.doc_id, r.kind, r.start, r.end) for r in personal_data(table(spark, texts)).collect())
    assert [f[1:] for f in found if f[0] in (2, 3, 4, 5)] == [
        ("email", 0, 5), ("email", 5, 11), ("ip", 0, 7), ("ip", 8, 15), ("card", 0, 19), ("phone", 3, 20)]
    assert [f[1:] for f in found if f[0] == 6] == [("email", 0, 50_001)]
    assert [texts[7][a:b] for d, k, a, b in found if k == "other"] == ["user#4711"]
    assert personal_data(table(spark, texts).limit(0)).count() == 0


def test_discovered_identifiers_lead_to_further_patterns_and_identifiers(spark):
    # Made-up names and numbers. Only codes seen behind "write to" lead to "badge no", and only badges to "locker".
    texts = [f"please write to m{i}@x.org" for i in range(12)]
    texts += [f"write to K-{i}7 , then badge no K-{i}7" for i in range(3)] + ["the badge no K-99 (new)"]
    texts += ["room 12 has 12 chairs", "write to 12", "in 12 days", "token = \"ab12cd\"."] + [f"room {i}" for i in range(13, 40)]
    found = [(r.doc_id, texts[r.doc_id][r.start : r.end]) for r in personal_data(table(spark, texts)).where("kind = 'other'").collect()]
    codes = sorted((12 + i, f"K-{i}7") for i in (0, 0, 1, 1, 2, 2))
    assert sorted(found) == [*codes, (15, "K-99"), (17, "12"), (19, "ab12cd")]


def test_formats_equal_a_plain_search_also_for_repeated_and_null_ids(spark, tmp_path):
    draw = random.Random(2)
    bits = ["a@b.c", "joe.x@m-n.org", "1.2.3.4", "999.1.1.1", "4111 1111 1111 1111", "+49 (30) 123456", "7", " ", "-", ".", "é😀", "x", "@", "+"]
    texts = ["".join(draw.choices(bits, k=12)) for _ in range(150)]
    rows = [(draw.choice([None, 1, 2, 3]), t) for t in texts]
    rows += rows[:20] + [(4, None), (5, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))

    def luhn(digits):
        return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    number = lambda m: re.sub("[^0-9]", "", m)
    formats = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
               ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
               ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(number(m)) <= 19 and luhn(number(m))),
               ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(number(m)) <= 15)]
    expected = []
    for doc, text in rows:
        spans = [[f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, text or "") if ok(m[0])] for k, p, ok in formats]
        digest = hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest()
        expected.append((doc or 0, *map(len, spans), digest))
    found = document_personal_data(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) for r in found) == sorted(expected)
