"""Chat formatting: one training example for every assistant turn.

An example holds all turns before a reply as its prompt and the reply as its
target; only the target is trained on. Turns after the last reply form a last
example without a target, so no turn is lost.

Template of a turn: ``<|im_start|>role``, a line break, the text, ``<|im_end|>``
and a line break. Texts and roles may hold such control strings themselves. To
tell them apart, each ``<|`` inside a text gets a second bar, ``<||``; removing
one bar gives the text back, also when it held ``<||`` before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: A formatted turn: group 1 is the role, group 2 the text.
TURN = r"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n"


def escape(text: Column) -> Column:
    """``text`` without control strings; null becomes empty."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def escape_role(role: Column) -> Column:
    """A role on one line: a backslash is doubled and a line break written as backslash n."""
    return F.replace(F.replace(escape(role), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def unescape_role(role: Column) -> Column:
    """The role that ``escape_role`` was given."""
    parts = F.transform(F.split(role, r"\\\\", -1), lambda x: F.replace(x, F.lit("\\n"), F.lit("\n")))
    return unescape(F.array_join(parts, "\\"))


def chat_examples(turns: DataFrame) -> DataFrame:
    """Training examples (conv_id, example, prompt, target) from rows (conv_id, turn, role, text).

    Turns are ordered by ``turn``, then role and text, so repeated turn numbers
    have a fixed order; null turns come first. ``target`` is empty in the last example of
    a conversation that doesn't end with a reply. Null conversation ids form
    one conversation. The reply's header belongs to the prompt and its end mark
    to the target, which teaches a model when to stop.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    head = lambda t: F.concat(F.lit(START), escape_role(t["role"]), F.lit("\n"))
    body = lambda t: F.concat(escape(t["text"]), F.lit(END))
    talks = talks.select(
        "conv_id",
        F.transform("turns", lambda t: F.struct((t["role"] == "assistant").alias("reply"), head(t).alias("head"), body(t).alias("body"))).alias("turns"),
    )
    last = F.size("turns") - 1
    ends = F.filter(F.sequence(F.lit(0), last), lambda i: (F.get("turns", i)["reply"]) | (i == last))
    before = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("at")), lambda t: F.concat(t["head"], t["body"])), "")
    own = F.get("turns", F.col("at"))
    return talks.select("conv_id", "turns", F.posexplode(ends).alias("example", "at")).select(
        "conv_id",
        "example",
        F.when(own["reply"], F.concat(before, own["head"])).otherwise(F.concat(before, own["head"], own["body"])).alias("prompt"),
        F.when(own["reply"], own["body"]).otherwise("").alias("target"),
    )


def read_back(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold: n_turns, digests of the turns and of the trained text, sizes."""
    whole = F.concat("prompt", "target")
    roles, texts = (F.regexp_extract_all("whole", F.lit(TURN), F.lit(group)) for group in (1, 2))
    talks = examples.groupBy("conv_id").agg(
        F.max_by(whole, "example").alias("whole"),
        F.sort_array(F.collect_list(F.struct("example", "target"))).alias("targets"),
        F.sum(F.char_length(whole)).alias("formatted_chars"),
    )
    shown = F.zip_with(roles, texts, lambda r, t: F.concat(unescape_role(r), F.lit("\n"), unescape(t), F.lit("\n")))
    trained = F.transform("targets", lambda x: unescape(F.regexp_replace(x["target"], r"<\|im_end\|>\n$", "")))
    return talks.select("conv_id", shown.alias("shown"), F.array_join(trained, "").alias("trained"), "formatted_chars").select(
        "conv_id",
        F.size("shown").cast("long").alias("n_turns"),
        F.sha2(F.array_join("shown", ""), 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
