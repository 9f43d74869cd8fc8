"""Personal data in texts: fixed formats, and identifiers that bootstrapped patterns introduce."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncframe.llm.storage import stored

# Matches begin where a run of their characters begins or the previous match
# ended; possessive repeats never step back. Both keep long runs linear.
_LOCAL = "[A-Za-z0-9._%+-]"
FORMATS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Any other word with a digit or an @ sign may be an identifier.
OTHER = "other"
PATTERNS = FORMATS | {OTHER: r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"}
KINDS = list(PATTERNS)

#: Up to so many words in front of an identifier make a pattern.
CONTEXT_WORDS = 3
#: A pattern counts once it introduces so many different known identifiers, and
#: if their scores make up this share of the different values that it introduces.
LEAST_KNOWN, CONFIDENT = 3, 0.5
#: Patterns that are trusted from the start, since credentials have no common format.
GIVEN = tuple(word + sign for word in ("token", "secret", "password", "api_key") for sign in (" =", ":"))


def _luhn(digits: Column) -> Column:
    """Whether the digits' check sum holds: every second one from the right is doubled."""
    backwards = F.split(F.reverse(digits), "")
    values = F.transform(
        backwards, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(2 * d.cast("int") - F.when(d >= "5", 9).otherwise(0))
    )
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def _valid(kind: Column, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    n = F.char_length(digits)
    small = F.forall(F.split(match, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", "").rlike("^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    return (
        F.when(kind == "ip", small)
        .when(kind == "card", F.when(n.between(13, 19), _luhn(digits)).otherwise(False))
        .when(kind == "phone", n.between(9, 15))
        .otherwise(True)
    )


def _context(gap: Column) -> Column:
    """The last words of ``gap`` in lower case, up to the first with a digit or an @ sign.

    The text is reversed, so that only its end is searched however long it is.
    """
    word = r"[^\s0-9@]++(?![0-9@])"
    last = F.regexp_extract(F.reverse(gap), rf"^\s*+({word}(?:\s++{word}){{0,{CONTEXT_WORDS - 1}}})", 1)
    return F.regexp_replace(F.lower(F.reverse(last)), r"\s+", " ")


def matches(docs: DataFrame) -> DataFrame:
    """All matches of every format in whole texts.

    Returns ``doc_id``, ``digest`` (of the text), ``kind``, ``start``, ``end``,
    ``value`` and ``context``, once for rows that are equal in id and text.
    Positions count characters. The text between matches gives their places,
    so nothing is searched twice.
    """
    # Every format has a digit or an @ sign; this plain test spares most texts the costly patterns.
    found = docs.where(F.col("text").rlike("[0-9@]")).select(
        "doc_id", "text", F.xxhash64("text").alias("digest"), *[F.regexp_extract_all("text", F.lit(p), 0).alias(k) for k, p in PATTERNS.items()]
    )

    def located(kind: str, pattern: str) -> Column:
        both = F.arrays_zip(F.split("text", pattern, -1).alias("gap"), F.col(kind).alias("match"))
        rows = F.transform(
            F.slice(both, 1, F.size(kind)),
            lambda r, i: F.struct(
                F.lit(kind).alias("kind"),
                i.alias("number"),
                F.char_length(r["gap"]).alias("gap"),
                r["match"].alias("value"),
                _context(r["gap"]).alias("context"),
            ),
        )
        return F.when(F.size(kind) > 0, rows).otherwise(F.array().cast("array<struct<kind:string,number:int,gap:int,value:string,context:string>>"))

    each = F.explode(F.concat(*[located(k, p) for k, p in PATTERNS.items()]))
    rows = found.select("doc_id", "digest", each.alias("m")).select("doc_id", "digest", "m.*")
    by_text = Window.partitionBy("doc_id", "digest", "kind").orderBy("number")
    repeated = F.coalesce(F.lag("number").over(by_text) == F.col("number"), F.lit(False))
    rows = rows.withColumn("repeated", repeated).where("not repeated")
    end = F.sum(F.col("gap") + F.char_length("value")).over(by_text.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Quotes, brackets and full stops around a word are not part of an identifier.
    is_other = F.col("kind") == OTHER
    opening = F.when(is_other, F.char_length(F.regexp_extract("value", r"^[\"'(\[{<]+", 0))).otherwise(0)
    bare = F.regexp_replace(F.substr("value", F.col("opening") + 1), r"[^\p{L}\p{N}]+$", "")
    placed = rows.withColumns({"start": end - F.char_length("value") + opening, "opening": opening}).withColumn(
        "value", F.when(is_other, bare).otherwise(F.col("value"))
    )
    return placed.where(_valid(F.col("kind"), F.col("value")) & (F.col("value") != "")).select(
        "doc_id", "digest", "kind", "start", (F.col("start") + F.char_length("value")).alias("end"), "value", "context"
    )


def introduced(found: DataFrame, given: Sequence[str] = GIVEN) -> DataFrame:
    """Words of kind ``other`` that stand where identifiers stand.

    Patterns are the one to three words in front of a value. Identifiers of a
    known format are the seeds, with score 1. A pattern's confidence is the sum
    of the scores of the known values that it introduces, as a share of all
    different values that it introduces; ``given`` patterns have confidence 1.
    A value becomes known if confident patterns introduce it in at least half
    of its places, and takes the best confidence as its score. Known values
    then induce further patterns, until a round adds no value. A number that
    occurs everywhere thus never makes its surroundings look like patterns.
    """
    spark = found.sparkSession
    words = F.split("context", " ")
    tails = F.transform(F.sequence(F.lit(1), F.size(words)), lambda n: F.array_join(F.slice(words, -n, n), " "))
    edges = (
        found.where("context != ''")
        .groupBy("value", "context")
        .agg(F.max(F.col("kind") != OTHER).alias("seed"))
        .select("value", "seed", F.col("context").alias("place"), F.explode(tails).alias("pattern"))
    )
    edges = stored(edges, "pattern-places")
    links = stored(edges.select("pattern", "value").distinct(), "pattern-values")
    trusted = spark.createDataFrame([(p, 1.0) for p in given], "pattern string, confidence double")
    known = stored(edges.where("seed").select("value", F.lit(1.0).alias("score")).distinct(), "known-values")
    while True:
        share = F.sum(F.coalesce("score", F.lit(0.0))) / F.count(F.lit(1))
        scored = links.join(known, "value", "left").groupBy("pattern").agg(share.alias("confidence"), F.count("score").alias("n"))
        sure = scored.where((F.col("n") >= LEAST_KNOWN) & (F.col("confidence") >= CONFIDENT)).select("pattern", "confidence")
        sure = stored(sure.union(trusted).groupBy("pattern").agg(F.max("confidence").alias("confidence")), "patterns")
        places = edges.join(sure, "pattern", "left").groupBy("value", "place").agg(F.max("confidence").alias("confidence"))
        values = places.groupBy("value").agg(
            F.max("confidence").alias("score"), (F.count("confidence") / F.count(F.lit(1))).alias("share")
        )
        fresh = values.where(F.col("share") >= CONFIDENT).select("value", "score").join(known, "value", "left_anti")
        fresh = stored(fresh, "discovered-values")
        if fresh.isEmpty():
            break
        known = stored(known.union(fresh), "known-values")
    behind = edges.join(sure, "pattern", "left_semi").select("value", F.col("place").alias("context")).distinct()
    return found.where(F.col("kind") == OTHER).join(behind, ["value", "context"], "left_semi")


def personal_data(docs: DataFrame, given: Sequence[str] = GIVEN) -> DataFrame:
    """Every span of personal data, one row each: ``doc_id``, ``digest``, ``kind``, ``start``, ``end`` and ``value``.

    E-mail and IP addresses, card numbers (13 to 19 digits with a right check
    sum) and phone numbers are found by format. ``other`` holds identifiers of
    unknown format behind patterns that mostly introduce known ones, or behind
    ``given`` patterns (one to three lower-case words); they never overlap the
    former. Null texts have no spans. ``digest``, the text's ``xxhash64``,
    tells texts with equal or null ids apart; rows that are equal in both give
    their spans once. Other columns are ignored.
    """
    found = stored(matches(docs), "matches")
    columns = ["doc_id", "digest", "kind", "start", "end", "value"]
    is_known = F.col("kind") != OTHER
    by_text = Window.partitionBy("doc_id", "digest").orderBy("start", "end")
    reach = F.max(F.when(is_known, F.col("end"))).over(by_text.rowsBetween(Window.unboundedPreceding, -1))
    following = F.min(F.when(is_known, F.col("start"))).over(by_text.rowsBetween(1, Window.unboundedFollowing))
    free = (F.coalesce(reach, F.lit(-1)) <= F.col("start")) & (F.coalesce(following, F.col("end")) >= F.col("end"))
    apart = stored(found.withColumn("free", free).where(is_known | F.col("free")).drop("free"), "identifiers")
    return found.where(is_known).select(columns).unionByName(introduced(apart, given).select(columns))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet")).select("doc_id", "text")
    spans = personal_data(docs)
    place = F.struct(
        F.array_position(F.lit(KINDS), F.col("kind")).alias("order"), "start", F.concat_ws(":", "kind", "start", "end").alias("span")
    )
    counts = [F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in KINDS]
    by_text = spans.groupBy(F.col("doc_id").alias("id"), "digest").agg(*counts, F.array_sort(F.collect_list(place)).alias("places"))
    empty = F.array().cast("array<string>")
    all_spans = F.coalesce(F.col("places.span"), empty)
    base = F.filter(all_spans, lambda s: ~s.startswith(OTHER))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_digest"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_digest") == F.col("digest"))
    return texts.join(by_text, same, "left").select(
        "doc_id",
        *[F.coalesce(f"n_{k}", F.lit(0)).cast("bigint").alias(f"n_{k}") for k in KINDS],
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(all_spans, ",").alias("spans"),
        F.size(all_spans).cast("bigint").alias("n_spans"),
    )
