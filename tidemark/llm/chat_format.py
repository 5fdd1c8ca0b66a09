r"""Renders conversations as training text, with a mask of what is to be learned.

The template is a small grammar::

    conversation := turn*
    turn         := "<s>" role newline text "</s>"

Control strings in a turn are escaped with a backslash behind their first
character, so that no text can forge a turn mark. A deterministic parser reads
rendered text back; a turn stays as it is only if it has no control string and
is read back equal to its source. A control string that already has
backslashes there gets one more, so that taking one away restores any text and
texts without control strings stay untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<s>", "</s>"
#: Strings that a text may not hold as they are: the template's own, and those that models take for turn marks.
CONTROL = r"([<\[])(\\*)(/?s>|/?INST\])"
ESCAPED = r"([<\[])\\(\\*)(/?s>|/?INST\])"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def render(role: Column, text: Column) -> Column:
    """A role holds no line break in rendered text; the two characters ``%`` and line break are written as ``%25`` and ``%0A``."""
    return F.concat(F.lit(START), F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")),
                    F.lit("\n"), text, F.lit(END))


def parse(rendered: Column) -> Column:
    """``(role, text, written)`` per turn of rendered text; ``written`` is the text as it stands there, escaped."""
    turns = F.filter(F.split(rendered, END, -1), lambda part: part.startswith(START))

    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        written = F.substring(part, F.length(head) + 2, F.length(part))
        role = F.replace(F.replace(F.substring(head, F.lit(len(START) + 1), F.length(head)), F.lit("%0A"), F.lit("\n")),
                         F.lit("%25"), F.lit("%"))
        return F.struct(unescape(role).alias("role"), unescape(written).alias("text"), written.alias("written"))

    return F.transform(turns, turn)


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per conversation: ``id, formatted, mask``.

    ``mask`` divides the formatted text into stretches ``(length, learned)`` in
    code points; the texts of assistant turns are learned, without their marks.

    Turns are ordered by number, then role and text; a null number comes first.
    A null role or text is an empty one. Repeated turns each stay. A null
    conversation id is a conversation of its own. An empty table gives an empty
    result.
    """
    source = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"),
                          *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a) for c, a in ((role_col, "role"), (text_col, "text"))])
    plain = render(F.col("role"), F.col("text"))
    back = parse(F.col("plain"))
    first = F.try_element_at("back", F.lit(1))
    clean = ~F.col("role").rlike(CONTROL) & ~F.col("text").rlike(CONTROL)
    same = clean & (F.size("back") == 1) & (first["role"] == F.col("role")) & (first["text"] == F.col("text"))
    rendered = source.withColumn("plain", plain).withColumn("back", back).withColumn(
        "done", F.when(same, F.col("plain"))
        .otherwise(render(escape(F.col("role")), escape(F.col("text")))))
    parts = F.struct("turn", "role", "text", "done", F.instr("done", "\n").alias("head"))
    joined = rendered.groupBy("id").agg(F.array_sort(F.collect_list(parts)).alias("parts"))
    mask = F.flatten(F.transform("parts", lambda p: F.array(
        F.struct(p["head"].alias("length"), F.lit(False).alias("learned")),
        F.struct((F.length(p["done"]) - p["head"] - len(END)).alias("length"), (p["role"] == LEARNED_ROLE).alias("learned")),
        F.struct(F.lit(len(END)).alias("length"), F.lit(False).alias("learned")))))
    return joined.select("id", F.array_join(F.transform("parts", lambda p: p["done"]), "").alias("formatted"), mask.alias("mask"))


def conversation_report(turns: DataFrame) -> DataFrame:
    """Size and digests of every formatted conversation, all read back from the formatted text and its mask."""
    formatted = format_conversations(turns).withColumn("turns", parse(F.col("formatted")))
    bodies = F.filter("mask", lambda _, i: i % 3 == 1)
    learned = F.filter(F.zip_with("turns", bodies, lambda t, m: F.when(
        m["learned"] & (F.length(t["written"]) == m["length"]), t["text"])), lambda text: text.isNotNull())
    read = formatted.withColumn("learned", F.array_join(learned, ""))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
