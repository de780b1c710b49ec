"""Conversations as training text, with attachments as placeholders and a loss mask.

A turn's content is a list of typed parts: text, image, audio or document. Each kind has its
own rule for how it is written and how many tokens it takes up, and a part list is flattened by
applying them in order: text is escaped, an attachment becomes a numbered placeholder whose
reference and token count are recorded. A turn is ``<|role|>content</s>``.

Control strings in texts (``<|``, ``<s>``, ``</s>``, ``[INST]``, ``[/INST]``) get a backslash after
their first character, those that have backslashes there get one more, so that removing one
restores the text. Neighbouring texts are joined before that, so none forms where two meet, and a
role has its own letters for ``<``, ``|`` and the backslash. Everything runs on built-in functions; a conversation is one row.

Odd rows: a null text or role is an empty one. Turns come by number, null first, ties by role
and text; repeated rows stay. Rows with a null conversation id form one conversation. A part of
an unknown kind is written like a document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "struct<kind:string,text:string,reference:string,units:long>"
#: Tokens that one unit of an attachment takes up: an image tile, a second of audio, a page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 800}
CONTROL = r"(\||/?s>|/?INST\])"
END = "</s>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL}", "$1$2$3")


def text_part(text: Column) -> Column:
    """A part list of one text."""
    none = F.lit(None)
    return F.array(F.struct(F.lit("text"), F.coalesce(text, F.lit("")), none, none).cast(PART))


def _joined(parts: Column) -> Column:
    """The parts with each row of neighbouring texts as one."""

    def added(done: Column, part: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        text = F.concat(F.coalesce(last["text"], F.lit("")), F.coalesce(part["text"], F.lit("")))
        both = text_part(text)
        meet = F.coalesce((last["kind"] == "text") & (part["kind"] == "text"), F.lit(False))
        return F.when(meet, F.concat(F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))), both)).otherwise(
            F.concat(done, F.array(part))
        )

    return F.when(F.size(parts) > 1, F.aggregate(parts, F.array().cast(f"array<{PART}>"), added)).otherwise(parts)


#: Characters of a role that could be read as a control string, and what stands for them; the backslash comes last in reading.
ROLE_LETTERS = {"\\": "\\b", "|": "\\p", "<": "\\l"}


def _written(part: Column, number: Column) -> Column:
    kind = F.when(part["kind"].isin(*UNIT_TOKENS), part["kind"]).otherwise("document")
    placeholder = F.concat(F.lit("<|"), kind, F.lit(":"), number.cast("string"), F.lit("|>"))
    return F.when(part["kind"] == "text", escape(F.coalesce(part["text"], F.lit("")))).otherwise(placeholder)


def _tokens(part: Column) -> Column:
    each = F.lit(UNIT_TOKENS["document"])
    for kind, tokens in UNIT_TOKENS.items():
        each = F.when(part["kind"] == kind, tokens).otherwise(each)
    return (F.coalesce(part["units"], F.lit(1)) * each).cast("long")


def conversations(turns: DataFrame) -> DataFrame:
    """Per conversation: ``formatted`` text, ``loss`` spans (start, length) and ``attachments``.

    ``turns`` has conv_id, turn, role and ``parts``, a list of typed parts."""
    role = F.coalesce("role", F.lit(""))
    for letter, written in ROLE_LETTERS.items():
        role = F.replace(role, F.lit(letter), F.lit(written))
    row = F.struct("turn", role.alias("role"), _joined(F.col("parts").cast(f"array<{PART}>")).alias("parts"))
    gathered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))
    flat = F.flatten(F.transform("turns", lambda turn, i: F.transform(turn["parts"], lambda part: F.struct(i.alias("turn"), part.alias("part")))))
    attached = F.filter(flat, lambda x: ~x["part"]["kind"].eqNullSafe(F.lit("text")))
    attached = F.transform(
        attached,
        lambda x, i: F.struct(
            (i + 1).alias("number"), x["turn"].alias("turn"), x["part"]["kind"].alias("kind"),
            x["part"]["reference"].alias("reference"), _tokens(x["part"]).alias("tokens"),
        ),
    )
    gathered = gathered.select("conv_id", "turns", attached.alias("attachments"))

    def before(i: Column) -> Column:
        return F.size(F.filter("attachments", lambda x: x["turn"] < i))

    def content(turn: Column, i: Column) -> Column:
        def number(j: Column) -> Column:
            return before(i) + F.size(F.filter(F.slice(turn["parts"], F.lit(1), j + 1), lambda x: ~x["kind"].eqNullSafe(F.lit("text"))))

        return F.array_join(F.transform(turn["parts"], lambda part, j: _written(part, number(j))), "")

    pieces = F.transform(
        "turns",
        lambda turn, i: F.struct(
            turn["role"].alias("role"), F.concat(F.lit("<|"), turn["role"], F.lit("|>")).alias("head"), content(turn, i).alias("body")
        ),
    )
    gathered = gathered.select("conv_id", "attachments", pieces.alias("pieces"))
    start = F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def spanned(done: Column, piece: Column) -> Column:
        body = done["at"] + F.length(piece["head"])
        span = F.array(F.struct(body.alias("start"), F.length(piece["body"]).alias("length")))
        return F.struct(
            (body + F.length(piece["body"]) + len(END)).alias("at"),
            F.when(piece["role"] == "assistant", F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"),
        )

    text = F.array_join(F.transform("pieces", lambda x: F.concat(x["head"], x["body"], F.lit(END))), "")
    return gathered.select(
        "conv_id", text.alias("formatted"), F.aggregate("pieces", start, spanned)["spans"].alias("loss"), "attachments"
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation: its turns (role and text) and the text under the loss mask, from the output alone."""
    pieces = F.split("formatted", END)
    pieces = F.slice(pieces, F.lit(1), F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        close = F.instr(piece, "|>")
        role = F.substring(piece, F.lit(3), close - 3)
        for letter, written in reversed(ROLE_LETTERS.items()):
            role = F.replace(role, F.lit(written), F.lit(letter))
        return F.struct(role.alias("role"), unescape(F.substring(piece, close + 2, F.length(piece))).alias("text"))

    masked = F.transform("loss", lambda span: unescape(F.substring("formatted", span["start"], span["length"])))
    return formatted.select("*", F.transform(pieces, turn).alias("turns"), F.array_join(masked, "").alias("learnt"))


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations of plain texts and sums up what the output says of them."""
    back = read_back(conversations(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))))
    lines = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
