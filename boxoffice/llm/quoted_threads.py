"""Rebuild conversations from messages that quote each other, and drop the quotes.

Quoted lines start with one ``>`` per level. Lines of a level are put together, so
that wrapping does not matter, and form a passage. A quoted passage belongs to the
latest earlier message that wrote the same passage itself. Where a reply quotes only
part of a message, pairs of neighbouring sentences decide, and then single ones. The
message that gave most of the outermost quotes is the one that a reply answers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.components import forest_roots
from ..operators.ordering import number_rows, with_last_known

_QUOTE = r"^(?:[ \t]*>)+ ?"
_ATTRIBUTION = r"(?i)^\s*(?:>[ \t]*)*on\s.{1,200}\swrote:\s*$"


def own_text(text: Column) -> Column:
    """``text`` without quoted lines and lines like ``On Monday, Ann wrote:``."""
    kept = F.filter(F.split(text, "\n"), lambda x: ~x.rlike(_QUOTE) & ~x.rlike(_ATTRIBUTION))
    return F.regexp_replace(F.array_join(kept, "\n"), r"^\s+|\s+$", "")


def quoted_passages(messages: DataFrame) -> DataFrame:
    """``place``, ``level``, ``kind``, ``mark`` and ``length`` of every passage and its parts; level 0 is a message's own text.

    Kind 2 is a whole passage, 1 two neighbouring sentences, and 0 a single one.
    ``messages`` has a unique ``place`` and a ``text``. Passages are compared in lower
    case with single spaces.
    """
    lines = messages.select("place", F.posexplode(F.split("text", "\n")).alias("line", "raw")) \
        .where(~F.col("raw").rlike(_ATTRIBUTION)) \
        .withColumn("level", F.length(F.regexp_replace(F.regexp_extract("raw", _QUOTE, 0), "[^>]", ""))) \
        .withColumn("raw", F.regexp_replace("raw", _QUOTE, ""))
    own_lines = Window.partitionBy("place").orderBy("line")
    turn = (F.col("level") != F.lag("level", 1, -1).over(own_lines)).cast("int")
    runs = lines.withColumn("turn", turn).withColumn("run", F.sum("turn").over(own_lines)) \
        .groupBy("place", "level", "run").agg(F.sort_array(F.collect_list(F.struct("line", "raw"))).alias("lines"))
    text = F.trim(F.lower(F.regexp_replace(F.array_join(F.transform("lines", lambda x: x["raw"]), " "), r"\s+", " ")))
    sentences, others = F.col("sentences"), F.greatest(F.size("sentences") - 1, F.lit(0))
    pairs = F.zip_with(F.slice(sentences, F.lit(1), others), F.slice(sentences, F.lit(2), others), lambda a, b: F.concat_ws(" ", a, b))
    return runs.select("place", "level", text.alias("text")).where(F.length("text") > 0) \
        .withColumn("sentences", F.split("text", r"(?<=[.!?]) ")) \
        .select("place", "level", F.posexplode(F.array(sentences, pairs, F.array("text"))).alias("kind", "parts")) \
        .select("place", "level", "kind", F.explode("parts").alias("part")) \
        .select("place", "level", "kind", F.xxhash64("kind", "part").alias("mark"), F.length("part").alias("length"))


def link_replies(messages: DataFrame, id_col: str, order_col: str, text_col: str = "text") -> DataFrame:
    """Every message with its ``conversation_id``, ``parent_id``, ``position`` and ``text`` without quotes.

    ``order_col`` says which message came first; ties go by id. A message that
    quotes nothing known has no parent and opens a conversation, whose id is that of
    its first message. ``position`` counts a conversation's messages from 0, parents
    before replies. Rows count one by one, so null or repeated ids stay apart; null
    texts quote nothing and stay null.
    """
    placed = number_rows(messages.select(F.col(id_col).alias("id"), F.col(order_col).alias("sent"), F.col(text_col).alias("text")),
                         ["sent", "id", "text"], "place").checkpoint()
    passages = quoted_passages(placed)
    own = F.when(F.col("level") == 0, F.col("place"))
    # A message's quotes sort before its own text, so it never answers itself.
    found = with_last_known(passages.withColumn("own", own).withColumn("late", (F.col("level") == 0).cast("int")),
                            ["mark"], ["place", "late", "level"], "own", "writer")
    given = [F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("length"))), F.lit(0)) for kind in (2, 1, 0)]
    votes = found.where((F.col("level") > 0) & F.col("writer").isNotNull()) \
        .groupBy("place", "level", "writer").agg(F.array(*given).alias("given"))
    parents = votes.groupBy("place") \
        .agg(F.max_by("writer", F.struct(-F.col("level"), F.col("given"), F.col("writer"))).alias("parent")).checkpoint()
    groups = forest_roots(parents, "place", "parent")
    threads = placed.join(parents, "place", "left").join(groups, F.col("place") == F.col("node"), "left") \
        .select("place", "id", "text", "parent", F.coalesce("root", "place").alias("thread"))
    # Numbering all messages by thread keeps a thread with a large share of them out of a single task.
    ordered = number_rows(threads.select("place", "thread"), ["thread", "place"], "n")
    firsts = ordered.groupBy("thread").agg(F.min("n").alias("first"))
    positions = ordered.join(firsts, "thread").select("place", (F.col("n") - F.col("first")).alias("position"))
    names = placed.select(F.col("place").alias("at"), F.col("id").alias("name"))
    return threads.join(positions, "place") \
        .join(names.toDF("thread", "conversation_id"), "thread") \
        .join(names.toDF("parent", "parent_id"), "parent", "left") \
        .select(F.col("id").alias(id_col), "conversation_id", "parent_id", "position", own_text(F.col("text")).alias("text"))
