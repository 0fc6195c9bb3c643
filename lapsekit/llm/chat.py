"""Chat formatting that can be read back.

A conversation becomes one text. Each turn is written as

    ### role
    text
    </turn>

and a deterministic parser recovers the turns. A text that would not come back
unchanged, because it holds a marker, is escaped: a backslash goes before the
marker, after any backslashes that stand there already.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MARKER = "(?:###|</turn>)"
END = "\n</turn>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"(\\*{MARKER})", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"\\(\\*{MARKER})", "$1")


def _role_line(role: Column) -> Column:
    # A role is one line: its line breaks become \n and its backslashes are doubled.
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def _read_role(line: Column) -> Column:
    parts = F.transform(F.split(line, r"\\\\", -1), lambda p: F.replace(p, F.lit("\\n"), F.lit("\n")))
    return F.array_join(parts, "\\")


def head(role: Column) -> Column:
    return F.concat(F.lit("### "), _role_line(role), F.lit("\n"))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    pieces = F.split(formatted, END, -1)

    def turn(piece: Column) -> Column:
        line = F.substring_index(piece, "\n", 1)
        body = F.substr(piece, F.length(line) + 2)
        return F.struct(_read_role(F.substr(line, F.lit(5))).alias("role"), unescape(body).alias("text"))

    # What follows the last end marker is empty.
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted``, and ``segments`` (text, loss) that make it up.

    ``loss`` is true for exactly the texts of ``trained_role``: the training loss covers them and no
    marker. Turns follow ``turn``, nulls first; ties follow role and text. A null role or text is
    empty; repeated rows are repeated turns. The formatted text is parsed again, and the job fails
    if a conversation doesn't come back as it was. Only the four columns are read, so others may have any name.
    """
    clean = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    alone = F.concat(head(F.col("role")), F.col("text"), F.lit(END))
    same = parse_turns(alone) == F.array(F.struct("role", "text"))
    marked = F.col("text").rlike(MARKER)
    written = clean.withColumn("body", F.when(same & ~marked, F.col("text")).otherwise(escape(F.col("text"))))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    grouped = written.withColumn("place", place).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "role", "text", "body"))).alias("turns"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(head(t.role).alias("text"), F.lit(False).alias("loss")),
        F.struct(t.body.alias("text"), (t.role == trained_role).alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))))
    formatted = grouped.withColumn("segments", segments).withColumn(
        "formatted", F.array_join(F.transform("segments", lambda s: s.text), ""))
    source = F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))
    checked = F.when(parse_turns(F.col("formatted")) == source, F.col("formatted")).otherwise(
        F.raise_error(F.concat(F.lit("conversation can't be read back: "), F.col("conv_id").cast("string"))))
    return formatted.select("conv_id", checked.alias("formatted"), "segments")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What a reader recovers from each formatted conversation: turns and trained text, as digests."""
    read = format_conversations(turns).select(
        "conv_id", "formatted", parse_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescape(s.text)), "")
        .alias("trained"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed.cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
