"""Chat conversations as training text: typed parts, turn markers, and a mask over what is learned.

Every turn is a list of parts. Text parts are escaped, so that control strings inside them stay text;
image, audio and document parts become placeholders in their place, with their reference and the number of
tokens they expand to recorded beside the text. Turns are laid out in order between markers, and the
loss mask lists where the assistant's words stand.

Null text, roles and parts count as empty. Turns are ordered by number, then role, then text, nulls
first; repeated turns all appear. Rows without a conversation id form one conversation. A conversation is
one row of the result, so it must fit in memory as a whole. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Tokens that one unit of an attachment expands to: an image tile, a second of audio, a document page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 800}
#: What a text writes, and how it stands in the output; read back in the opposite order.
ESCAPES = (("<!", "<!!"), ("<|", "<!|"))


def _swap(text: Column, pairs) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def escaped(text: Column) -> Column:
    return _swap(F.coalesce(text, F.lit("")), ESCAPES)


def unescaped(text: Column) -> Column:
    return _swap(text, [(new, old) for old, new in reversed(ESCAPES)])


def _escaped_role(role: Column) -> Column:
    return F.replace(escaped(role), F.lit("\n"), F.lit("<!n"))


def _unescaped_role(role: Column) -> Column:
    return unescaped(F.replace(role, F.lit("<!n"), F.lit("\n")))


def text_part(text: Column) -> Column:
    """A plain text as a list of typed parts."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("uri"),
                            F.lit(None).cast("int").alias("units")))


def _placeholder(part: Column) -> Column:
    """How an attachment looks in the text; kinds that are not known are plain attachments."""
    known = F.when(part["kind"].isin(*UNIT_TOKENS), F.concat(F.lit("<|"), part["kind"], F.lit("|>")))
    return F.coalesce(known, F.lit("<|attachment|>"))


def _body(parts: Column) -> Column:
    """Visit the parts in order. Neighbouring texts are escaped together, since a control string may be cut between them."""
    def visit(seen: Column, part: Column) -> Column:
        text = F.concat(seen["text"], F.coalesce(part["text"], F.lit("")))
        closed = F.concat(seen["done"], escaped(seen["text"]), _placeholder(part))
        return (F.when(part.isNull(), seen).when(part["kind"] == "text", F.struct(seen["done"].alias("done"), text.alias("text")))
                .otherwise(F.struct(closed.alias("done"), F.lit("").alias("text"))))

    start = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))
    return F.aggregate(parts, start, visit, lambda seen: F.concat(seen["done"], escaped(seen["text"])))


def _tokens(part: Column) -> Column:
    count = F.lit(0)
    for kind, tokens in UNIT_TOKENS.items():
        count = F.when(part["kind"] == kind, F.coalesce(part["units"], F.lit(1)) * tokens).otherwise(count)
    return count


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from ``turns`` (conv_id, turn, role, parts).

    Returns conv_id, formatted, loss_spans (start and length in characters, from 1), attachments (kind, uri
    and tokens, in the order of their placeholders) and attachment_tokens.
    """
    parts = F.coalesce("parts", F.array().cast(turns.schema["parts"].dataType))
    head = F.concat(F.lit(START), _escaped_role(F.col("role")), F.lit("\n"))
    files = F.transform(F.filter(parts, lambda p: p["kind"] != "text"), lambda p: F.struct(
        p["kind"].alias("kind"), p["uri"].alias("uri"), _tokens(p).alias("tokens")))
    laid = turns.select("conv_id", "turn", "role", head.alias("head"), files.alias("files"),
                        _body(parts).alias("body"))
    laid = laid.withColumn("size", F.length("head") + F.length("body") + len(END) + 1)
    earlier = (Window.partitionBy("conv_id").orderBy("turn", "role", "body")
               .rowsBetween(Window.unboundedPreceding, -1))
    placed = laid.withColumn("at", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    turn = F.struct("at", F.concat("head", "body", F.lit(END + "\n")).alias("piece"), "files", F.struct(
        (F.col("at") + F.length("head") + 1).cast("int").alias("start"), F.length("body").alias("length")).alias("span"),
        F.coalesce(F.col("role") == "assistant", F.lit(False)).alias("learned"))
    whole = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    attached = F.flatten("turns.files")
    return whole.select(
        "conv_id", F.array_join("turns.piece", "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: t["span"]).alias("loss_spans"),
        attached.alias("attachments"),
        F.aggregate(attached, F.lit(0).cast("long"), lambda n, f: n + f["tokens"]).alias("attachment_tokens"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation; placeholders stay as they are."""
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        _unescaped_role(F.substring_index(p, "\n", 1)).alias("role"),
        unescaped(F.substring(p, F.instr(p, "\n") + 1, F.length(p) - F.instr(p, "\n") - len(END) - 1)).alias("text")))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(
        F.substring(formatted, s["start"], s["length"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text) and describe what reads back from the output."""
    formatted = format_conversations(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    back = formatted.withColumn("turns", read_turns(F.col("formatted"))).withColumn(
        "learned", learned_text(F.col("formatted"), F.col("loss_spans")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
