"""Formatting of conversations whose messages hold typed parts.

A conversation becomes one text. Each turn is ``<|im_start|>role``, a new line, its
content and ``<|im_end|>``, then a new line. Text parts stand as they are, but no text can end
its turn: a backslash goes into every ``<|`` of a text, and one more where there are
backslashes already, which :func:`unescape` undoes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
# Model tokens that one unit of an attachment takes: a pixel, a second, a page.
TOKENS_PER_UNIT = {"image": 1 / 784, "audio": 25.0, "document": 1000.0}


def escape(text: Column) -> Column:
    """Make a text free of control strings, reversibly."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Restore a text from its escaped form."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role(role: Column) -> Column:
    """A role on one line: its new lines and per cent signs in URL form, control strings escaped."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _rate(kind: Column) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair]), kind)


def text_part(text: Column) -> Column:
    """A message's parts when it is a single text."""
    nothing = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), nothing.cast("string").alias("ref"), nothing.cast("double").alias("units")))


def format_conversations(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", parts: str = "parts", learn: str = "assistant") -> DataFrame:
    """One formatted text for each conversation.

    ``parts`` is an array of (kind, text, ref, units). Parts of kind image, audio and
    document become a placeholder such as ``<|image|>``; any other kind is text. Returns

    * ``conversation`` and ``formatted``, the text;
    * ``turns``, their number;
    * ``loss``, spans (start, length in characters) of what the role ``learn`` says;
    * ``attachments``: turn, kind, ref and tokens, in order; ``tokens`` is what the
      placeholder expands to, at least 1.

    Turns follow ``turn``, nulls first, then role and content, so repeated rows stay and
    ties don't depend on partitioning. Null roles, texts and parts are empty. A
    conversation is one row, so its length is bounded by what a task can hold.
    """
    visit = lambda p: F.when(p["kind"].isin(*TOKENS_PER_UNIT), F.concat(F.lit("<|"), p["kind"], F.lit("|>"))).otherwise(escape(F.coalesce(p["text"], F.lit(""))))
    held = F.coalesce(parts, F.expr("array()").cast(messages.schema[parts].dataType))
    tokens = lambda p: F.greatest(F.lit(1), F.ceil(F.coalesce(p["units"], F.lit(0.0)) * _rate(p["kind"]))).cast("long")
    files = F.transform(F.filter(held, lambda p: p["kind"].isin(*TOKENS_PER_UNIT)), lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), tokens(p).alias("tokens")))
    rows = messages.select(
        F.col(conversation).alias("conversation"),
        F.col(turn).alias("turn"),
        _role(F.coalesce(role, F.lit(""))).alias("role"),
        F.array_join(F.transform(held, visit), "").alias("content"),
        files.alias("files"),
        F.coalesce(F.col(role) == learn, F.lit(False)).alias("learn"),
    )
    head = F.concat(F.lit(START), "role", F.lit("\n"))
    order = Window.partitionBy("conversation").orderBy("turn", "role", "content")
    size = F.length(head) + F.length("content") + len(END)
    begin = F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("content") - len(END)
    placed = rows.withColumn("place", F.row_number().over(order)).withColumn("begin", begin)
    said = F.struct("place", F.concat(head, "content", F.lit(END)).alias("text"), "begin", F.length("content").alias("length"), "learn", "turn", "files")
    whole = placed.groupBy("conversation").agg(F.array_sort(F.collect_list(said)).alias("all"))
    attachments = F.flatten(F.transform("all", lambda t: F.transform(t["files"], lambda f: F.struct(t["turn"].alias("turn"), f["kind"].alias("kind"), f["ref"].alias("ref"), f["tokens"].alias("tokens")))))
    spans = F.transform(F.filter("all", lambda t: t["learn"]), lambda t: F.struct(t["begin"].alias("start"), t["length"].alias("length")))
    return whole.select(
        "conversation",
        F.array_join(F.transform("all", lambda t: t["text"]), "").alias("formatted"),
        F.size("all").cast("long").alias("turns"),
        spans.alias("loss"),
        attachments.alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """Turns (role, text) of a formatted conversation, placeholders left in place."""
    pieces = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 1 << 30)
    plain = lambda t: F.replace(F.replace(unescape(t), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
    return F.transform(
        pieces,
        lambda t: F.struct(
            plain(F.substring_index(t, "\n", 1)).alias("role"),
            unescape(F.substring(t, F.instr(t, "\n") + 1, F.length(t) - F.instr(t, "\n") - len(END))).alias("text"),
        ),
    )


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Digests of all turns and of the learned text of each conversation, read back from its formatted text."""
    done = format_conversations(messages.withColumn("parts", text_part(F.col("text"))))
    turns = F.array_join(F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s["start"].cast("int") + 1, s["length"]))), "")
    return done.select(
        F.col("conversation").alias("conv_id"),
        F.size(read_turns(F.col("formatted"))).cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
