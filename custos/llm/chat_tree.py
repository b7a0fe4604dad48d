"""Chat formatting as a prefix tree: turns that conversations share from their start are stored once.

Conversations are sorted by their turns, which puts every subtree together, and
numbered in that order. A turn belongs to the first conversation that reaches it
by the same turns. A conversation's own turns form one run of text; what comes
before them lies at the start of earlier runs. So the runs, in order, are the
tree's text depth-first, and the attention intervals of a run are the leading
characters of a few others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custos.llm.storage import stored
from custos.workspace import new_run_dir

HEAD, ROLE_END, TURN_END = "### ", ": ", " </turn>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column, role: bool = False) -> Column:
    """Codes in place of backslashes and of what would read as a control string; every backslash then starts a code."""
    text = F.replace(text, F.lit("\\"), F.lit("\\b"))
    text = F.regexp_replace(text, "#(?=##)", r"\\h")
    text = F.regexp_replace(text, "<(?=/turn>)", r"\\l")
    return F.replace(text, F.lit(":"), F.lit("\\c")) if role else text


def unescape(text: Column) -> Column:
    """The text that escape() was given."""
    for code, sign in (("\\h", "#"), ("\\l", "<"), ("\\c", ":"), ("\\b", "\\")):
        text = F.replace(text, F.lit(code), F.lit(sign))
    return text


def write_chats(conversations: DataFrame, path: str) -> None:
    """Format ``conversations`` (``conv_id, turn, role, text``) into the new folder ``path``.

    ``runs`` holds one row per conversation with turns of its own: ``run`` (its
    number in depth-first order), ``text``, ``position`` (the position id of its first
    character; the following count up), ``context`` (runs and the number of their
    leading characters that it attends to, besides itself) and ``loss`` (the spans of
    its assistant texts). ``paths`` holds, for every conversation, the runs and
    numbers of leading characters that make up its text.

    Turns are ordered by ``turn``, ties by role and text. Null roles and texts count
    as empty, rows without an id as one conversation. Repeated rows are turns of
    their own. Other columns are ignored.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    digest = lambda t: F.substring(F.sha2(F.concat(F.sha2(t["role"], 256), t["text"]), 256), 1, 32)
    chain = F.aggregate(
        "digests",
        F.struct(F.lit("").alias("last"), F.array().cast("array<string>").alias("all")),
        lambda s, d: F.struct(
            F.substring(F.sha2(F.concat(s["last"], d), 256), 1, 32).alias("last"),
            F.array_append(s["all"], F.substring(F.sha2(F.concat(s["last"], d), 256), 1, 32)).alias("all"),
        ),
        lambda s: s["all"],
    )
    line = lambda t: F.concat(F.lit(HEAD), escape(t["role"], role=True), F.lit(ROLE_END), escape(t["text"]), F.lit(TURN_END))
    chats = (
        conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("turns"))
        .withColumn("digests", F.transform("turns", digest))
        .repartitionByRange("digests", "conv_id").sortWithinPartitions("digests", "conv_id")
        .select("conv_id", F.monotonically_increasing_id().alias("run"), chain.alias("keys"), "turns", F.transform("turns", line).alias("lines"))
    )
    chats = stored(chats, f"{path}/chats")
    turns = chats.select("run", F.explode(F.arrays_zip("keys", F.transform("lines", F.char_length).alias("chars"))).alias("t")).select(
        "run", F.col("t.keys").alias("key"), F.col("t.chars").alias("chars")
    )
    owners = turns.groupBy("key").agg(F.min("run").alias("owner"))
    spans = turns.join(owners, "key").groupBy("run", "owner").agg(F.sum("chars").alias("chars"), F.count("*").alias("turns"))
    paths = spans.groupBy("run").agg(
        F.array_sort(F.collect_list(F.struct(F.col("owner").alias("run"), "chars"))).alias("path"),
        F.sum(F.when(F.col("owner") == F.col("run"), F.col("turns")).otherwise(0)).alias("own"),
    )
    paths = stored(chats.select("run", "conv_id").join(paths, "run"), f"{path}/paths")

    count = F.col("own").cast("int")
    loss = F.aggregate(
        F.arrays_zip(F.slice("turns", -count, count).alias("turn"), F.slice("lines", -count, count).alias("line")),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<first: int, chars: int>>").alias("spans")),
        lambda s, t: F.struct(
            (s["at"] + F.char_length(t["line"])).alias("at"),
            F.when(t["turn"]["role"] == TRAINED_ROLE, F.array_append(s["spans"], F.struct(
                (s["at"] + len(HEAD + TRAINED_ROLE + ROLE_END)).alias("first"),
                (F.char_length(t["line"]) - len(HEAD + TRAINED_ROLE + ROLE_END + TURN_END)).alias("chars"),
            ))).otherwise(s["spans"]).alias("spans"),
        ),
        lambda s: s["spans"],
    )
    context = F.slice("path", F.lit(1), F.size("path") - 1)
    chats.join(paths.where("own > 0").drop("conv_id"), "run").select(
        "run",
        F.aggregate(context, F.lit(0).cast("long"), lambda n, p: n + p["chars"]).alias("position"),
        context.alias("context"),
        F.array_join(F.slice("lines", -count, count), "").alias("text"),
        loss.alias("loss"),
    ).write.parquet(f"{path}/runs")


def read_chats(spark: SparkSession, path: str) -> DataFrame:
    """``(conv_id, formatted, turns, loss_text)`` of every conversation in a folder that write_chats made.

    ``formatted`` is its text in the template, ``turns`` the roles and texts read from
    it, ``loss_text`` what its loss mask covers, joined and without escapes.
    """
    steps = spark.read.parquet(f"{path}/paths").select("conv_id", F.col("run").alias("chat"), F.explode("path").alias("p"))
    runs = spark.read.parquet(f"{path}/runs").select("run", "text", "loss")
    covered = F.transform(
        F.filter("loss", lambda s: s["first"] < F.col("p.chars")), lambda s: F.substring("text", s["first"] + 1, s["chars"])
    )
    parts = steps.join(runs, F.col("p.run") == F.col("run")).select(
        "conv_id", "chat", F.struct("run", F.substring("text", F.lit(1), F.col("p.chars").cast("int")).alias("text"), unescape(F.array_join(covered, "")).alias("loss")).alias("part")
    )
    chats = parts.groupBy("chat", "conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    lines = F.split("formatted", TURN_END)
    turn = lambda t: F.struct(
        unescape(F.substring_index(F.substr(t, F.lit(len(HEAD) + 1)), ROLE_END, 1)).alias("role"),
        unescape(F.substr(t, F.instr(t, ROLE_END) + len(ROLE_END))).alias("text"),
    )
    return chats.select("conv_id", F.array_join("parts.text", "").alias("formatted"), F.array_join("parts.loss", "").alias("loss_text")).select(
        "conv_id", "formatted", F.transform(F.slice(lines, F.lit(1), F.size(lines) - 1), turn).alias("turns"), "loss_text"
    )


def format_chats(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation, read back from the formatted output.

    ``turns_sha256`` covers role, newline, text and newline of each turn in order;
    ``loss_chars`` and ``loss_sha256`` the text under the loss mask.
    """
    spark = conversations.sparkSession
    path = new_run_dir(spark, "chats")
    write_chats(conversations, path)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_chats(spark, path).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
