"""Conversations as training windows within a token budget, with a mask for what is learned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn>", "</turn>"
#: Control strings and what stands for them inside a role or text; backslashes are doubled first.
ESCAPES = {"<turn>": "<\\turn>", "</turn>": "<\\/turn>"}
ROLE_ESCAPES = ESCAPES | {"\n": "<\\n>"}


def escaped(text: Column, escapes: dict[str, str] = ESCAPES) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control, written in escapes.items():
        text = F.replace(text, F.lit(control), F.lit(written))
    return text


def unescaped(text: Column, escapes: dict[str, str] = ESCAPES) -> Column:
    for control, written in escapes.items():
        text = F.replace(text, F.lit(written), F.lit(control))
    return F.replace(text, F.lit("\\\\"), F.lit("\\"))


def written_bytes(role: Column, text: Column) -> Column:
    """UTF-8 bytes of a formatted turn; byte-level tokenizers never make more tokens of it."""
    return F.octet_length(escaped(role, ROLE_ESCAPES)) + F.octet_length(escaped(text)) + len(OPEN + "\n" + CLOSE + "\n")


def chat_windows(conversations: DataFrame, budget: int = 8192, history: int = 1024, tokens: Column | None = None) -> DataFrame:
    """Format conversations as windows of at most ``budget`` tokens that begin and end with whole turns.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns run by ``turn`` (nulls first), then role and text; repeated
    rows are repeated turns, and null roles and texts are empty. ``tokens``
    tells how many tokens a formatted turn takes, for example a column of
    counts from the tokenizer in use; by default, and where it is null, its
    UTF-8 bytes, which byte-level tokenizers never exceed.

    Prefix sums of the turns' tokens cut a conversation into stretches, and a
    turn goes to the one in which it ends; a turn longer than a stretch stands
    alone. Each later window begins with the system turn and with the last
    turns of the window before, up to ``history`` tokens and as far as the
    budget allows. Turns are never cut, so a window exceeds the budget only
    where a single turn does so together with the system turn.

    Returns ``conv_id``, ``window`` (from 0), ``text``, ``repeated`` (how many
    leading turns stood in an earlier window) and ``loss``: the [start, end)
    character spans to learn, which are the assistant texts of turns that are
    not repeated.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    length = written_bytes(role, text) if tokens is None else F.coalesce(tokens, written_bytes(role, text))
    rows = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"), length.cast("bigint").alias("tokens"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    turns = rows.select("*", F.row_number().over(order).alias("place"))
    by_place = Window.partitionBy("conv_id").orderBy("place")
    so_far = by_place.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = turns.withColumn("is_system", (F.col("place") == 1) & (F.col("role") == "system"))
    system = F.first(F.when(F.col("is_system"), F.col("tokens")).otherwise(0)).over(so_far)
    turns = turns.withColumns({"end": F.sum("tokens").over(so_far), "system": system})
    stretch = F.greatest((F.lit(budget - history) - F.col("system")) / 2, F.lit(1))
    turns = turns.withColumns(
        {
            "cell": F.floor(F.greatest(F.col("end") - F.col("system") - 1, F.lit(0)) / stretch),
            "alone": (F.col("tokens") > stretch) & ~F.col("is_system"),
        }
    )
    cut = (F.col("cell") != F.lag("cell").over(by_place)) | F.col("alone") | F.lag("alone").over(by_place)
    after_system = F.lag("is_system").over(by_place)
    turns = turns.withColumn("new", F.coalesce(cut & ~after_system, F.lit(False)).cast("int"))
    turns = turns.withColumn("window", F.sum("new").over(so_far))
    last = F.max("end").over(Window.partitionBy("conv_id", "window"))
    next_last = F.max("end").over(Window.partitionBy("conv_id").orderBy("window").rangeBetween(1, 1))
    room = F.least(F.lit(history), F.lit(budget) - F.col("system") - (next_last - last))
    turns = turns.withColumn("recent", last - F.col("end") + F.col("tokens") <= room).withColumn("system", F.col("is_system"))

    fields = ["place", "role", "text"]
    fresh = turns.select("conv_id", "window", *fields, F.lit(False).alias("again"))
    recent = turns.where(F.col("recent") & ~F.col("system")).select(
        "conv_id", (F.col("window") + 1).alias("window"), *fields, F.lit(True).alias("again")
    )
    later = turns.where((F.col("window") > 0) & (F.col("new") == 1)).select("conv_id", "window")
    first = turns.where("system").select("conv_id", *fields, F.lit(True).alias("again"))
    repeated = first.join(later, "conv_id").select(fresh.columns)
    placed = fresh.unionByName(recent).unionByName(repeated)
    gathered = placed.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(F.struct("place", "again", "role", "text"))).alias("turns")
    )
    gathered = gathered.where(F.exists("turns", lambda t: ~t["again"]))
    return gathered.select("conv_id", F.col("window").cast("int").alias("window"), *_formatted("turns"))


def _formatted(turns: str) -> list[Column]:
    head = lambda t: F.concat(F.lit(OPEN), escaped(t["role"], ROLE_ESCAPES), F.lit("\n"))
    parts = F.transform(
        turns,
        lambda t: F.struct(
            head(t).alias("head"), escaped(t["text"]).alias("body"), (~t["again"] & (t["role"] == "assistant")).alias("learn")
        ),
    )
    length = lambda p: F.char_length(p["head"]) + F.char_length(p["body"]) + len(CLOSE) + 1
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def walk(done: Column, part: Column) -> Column:
        start = done["at"] + F.char_length(part["head"])
        span = F.struct(start.alias("start"), (start + F.char_length(part["body"])).alias("end"))
        spans = F.when(part["learn"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct((done["at"] + length(part)).alias("at"), spans.alias("spans"))

    text = F.array_join(F.transform(parts, lambda p: F.concat(p["head"], p["body"], F.lit(CLOSE + "\n"))), "")
    repeated = F.size(F.filter(turns, lambda t: t["again"]))
    return [text.alias("text"), repeated.alias("repeated"), F.aggregate(parts, none, walk)["spans"].alias("loss")]


def turns_of(text: Column) -> Column:
    """Read a window's text back into an array of (role, text)."""
    pieces = F.split(text, CLOSE + "\n", -1)
    bodies = F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.substring(p, len(OPEN) + 1, 2**31 - 1))
    return F.transform(
        bodies,
        lambda b: F.struct(
            unescaped(F.substring_index(b, "\n", 1), ROLE_ESCAPES).alias("role"),
            unescaped(F.substr(b, F.instr(b, "\n") + 1)).alias("text"),
        ),
    )


def learned_texts(text: Column, loss: Column) -> Column:
    """The unescaped texts under the loss mask, in order."""
    return F.transform(loss, lambda s: unescaped(F.substr(text, s["start"] + 1, s["end"] - s["start"])))


def window_digests(windows: DataFrame) -> DataFrame:
    """Read windows back and sum up each conversation, so that a formatted corpus can be checked against its source.

    ``turns_sha256`` covers role and text of every turn, each followed by a
    line feed; ``loss_sha256`` and ``loss_chars`` cover the learned texts.
    """
    own = F.expr("slice(turns, repeated + 1, size(turns))")
    read = windows.withColumn("turns", turns_of(F.col("text"))).select(
        "conv_id",
        "window",
        F.char_length("text").alias("chars"),
        F.transform(own, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))).alias("turns"),
        F.array_join(learned_texts(F.col("text"), F.col("loss")), "").alias("learned"),
    )
    parts = F.array_sort(F.collect_list(F.struct("window", "turns", "learned")))
    whole = read.groupBy("conv_id").agg(parts.alias("parts"), F.sum("chars").alias("formatted_chars"))
    turns, learned = F.flatten(F.col("parts.turns")), F.array_join("parts.learned", "")
    return whole.select(
        "conv_id",
        F.size(turns).cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.char_length(learned).cast("bigint").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars",
    )
