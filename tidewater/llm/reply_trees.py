"""Training conversations from trees of replies.

Each root-to-leaf path of a tree is a possible conversation. Self-joins that
double their reach each time (a message's parent, then its ancestor 2, 4, 8 ...
above) give every path's root, length and score in a number of steps that is the
logarithm of the depth. The best path of each tree is then read back through the
same steps, and its turns are written with one template::

    <|role|>user<|text|>How are you?<|end|>
    <|role|>assistant<|text|>Well.<|end|>

No text can hold a control string: ``<|`` is written ``<\\|``, and where
backslashes stood between the two signs already there is one more, so that taking
one away restores the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def escaped(text: str | Column) -> Column:
    """Text in which no control string can occur."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: str | Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def conversation_messages(turns: DataFrame) -> DataFrame:
    """Plain conversations as reply trees in which each turn answers the one before it.

    Turns are taken in the order of ``turn``, null first; rows that share a turn follow by role and text.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    turns = turns.select("conv_id", "turn", "role", "text").withColumn("place", place)
    before = F.struct("conv_id", (F.col("place") - 1).alias("place"))
    return turns.select(
        F.struct("conv_id", "place").alias("message_id"), F.when(F.col("place") > 1, before).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"),
    )


def best_threads(messages: DataFrame) -> DataFrame:
    """The messages of the best root-to-leaf path of every tree: root_id, place (from 1), message_id, role, text.

    A path's score is the mean ``score`` of its messages, a null score counting as 0; of equal paths the one with the
    smallest leaf id wins. A message whose parent is null or missing is a root. Of rows that repeat a ``message_id`` the
    smallest counts; rows without an id, and replies that lead back to themselves, belong to no tree and are left out.
    """
    fields = F.struct("parent_id", "role", "text", "score")
    messages = (
        messages.where("message_id is not null").groupBy("message_id").agg(F.min(fields).alias("m"))
        .select("message_id", "m.*")
    )
    steps = messages.select(
        "message_id", F.col("parent_id").alias("up"), F.col("message_id").alias("top"), F.lit(1).cast("long").alias("length"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"),
    ).checkpoint()
    levels = []
    most = max(1, steps.count()).bit_length() + 1
    while len(levels) < most and steps.where("up is not null").limit(1).count():
        above = steps.select(
            F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("top").alias("over"),
            F.col("length").alias("more"), F.col("total").alias("sum"),
        )
        joined = steps.join(above, "up", "left")
        levels.append(joined.where("over is not null").select("message_id", "up", steps["length"]))
        steps = joined.select(
            "message_id", F.col("next").alias("up"), F.coalesce("over", "top").alias("top"),
            (F.col("length") + F.coalesce("more", F.lit(0))).alias("length"),
            (F.col("total") + F.coalesce("sum", F.lit(0.0))).alias("total"),
        ).checkpoint()

    parents = messages.select(F.col("parent_id").alias("message_id")).where("message_id is not null").distinct()
    leaves = steps.where("up is null").join(parents, "message_id", "left_anti")
    rank = F.struct((-F.col("total") / F.col("length")).alias("order"), "message_id", "length")
    chosen = leaves.groupBy(F.col("top").alias("root_id")).agg(F.min(rank).alias("leaf"))
    path = chosen.select("root_id", "leaf.message_id", F.col("leaf.length").alias("place"))
    for level in levels:
        higher = path.join(level, "message_id").select(
            "root_id", F.col("up").alias("message_id"), (F.col("place") - F.col("length")).alias("place")
        )
        path = path.unionByName(higher).checkpoint()
    return path.join(messages.select("message_id", "role", "text"), "message_id").select(
        "root_id", "place", "message_id", "role", "text"
    )


def format_threads(threads: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """Write each thread with the template: root_id, formatted, loss_spans.

    ``loss_spans`` are the texts to learn from, those of role ``learn_from``: position (from 0) and length in the UTF-8
    bytes of ``formatted``. Null roles and texts are empty.
    """
    role, text = (escaped(F.coalesce(F.col(c).cast("string"), F.lit(""))) for c in ("role", "text"))
    turns = threads.select(
        "root_id", "place", text.alias("text"), F.concat(F.lit("<|role|>"), role, F.lit("<|text|>")).alias("head"),
        F.coalesce(F.col("role") == learn_from, F.lit(False)).alias("learn"),
    )
    end = F.lit("<|end|>\n")
    before = Window.partitionBy("root_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    size = F.octet_length(F.concat("head", "text", end))
    start = F.coalesce(F.sum(size).over(before), F.lit(0)) + F.octet_length("head")
    turns = turns.withColumn("span", F.struct(start.cast("int").alias("start"), F.octet_length("text").alias("length")))
    gathered = F.array_sort(F.collect_list(F.struct("place", F.concat("head", "text", end).alias("piece"), "learn", "span")))
    return turns.groupBy("root_id").agg(gathered.alias("turns")).select(
        "root_id", F.array_join("turns.piece", "").alias("formatted"),
        F.expr("transform(filter(turns, t -> t.learn), t -> t.span)").alias("loss_spans"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Turns and texts to learn from, as found in formatted conversations: root_id, turns, loss_texts, formatted."""
    after_role = F.filter(F.split("formatted", r"<\|role\|>", -1), lambda _, place: place > 0)
    parts = F.transform(after_role, lambda t: F.split(t, r"<\|(?:text|end)\|>", -1))
    turns = F.transform(parts, lambda t: F.struct(unescaped(t[0]).alias("role"), unescaped(t[1]).alias("text")))
    under = F.transform(
        "loss_spans",
        lambda s: unescaped(F.substring(F.col("formatted").cast("binary"), s["start"] + 1, s["length"]).cast("string")),
    )
    return formatted.select("root_id", turns.alias("turns"), under.alias("loss_texts"), "formatted")


def thread_digests(formatted: DataFrame) -> DataFrame:
    """Lengths and digests of what formatted conversations hold, one row each."""
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join("loss_texts", "")
    return read_back(formatted).select(
        F.col("root_id.conv_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"), F.char_length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"), F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
