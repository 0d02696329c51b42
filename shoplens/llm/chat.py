"""Chat turns as training text, with images, sounds and documents as placeholders.

A turn's content is a list of typed parts. A visitor walks over them in order and writes text as
escaped text and everything else as a numbered placeholder; for each placeholder it records what
it refers to and how many tokens it will take once a model's encoder has expanded it. Each turn
becomes one segment, so a conversation of any length is a sequence of rows, and its text is their
concatenation. Segments can be read back exactly.
"""

from __future__ import annotations

import hashlib
import math
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Types of a part's fields. ``size`` holds width and height of an image in pixels, the seconds of a
#: sound, or the pages of a document.
PARTS = "array<struct<type: string, text: string, reference: string, size: array<double>>>"
#: Columns added to every turn.
FORMATTED = ("formatted string, is_target boolean, text_start int, text_end int, attachments "
             "array<struct<placeholder: string, type: string, reference: string, tokens: int>>, "
             "attachment_tokens long")

#: Side in pixels of the image patches, and tokens per second of sound and per page of a document.
PATCH, TOKENS_PER_SECOND, TOKENS_PER_PAGE = 28, 25, 600
#: Role whose texts are learned.
TARGET_ROLE = "assistant"

BEGIN, END = "### ", " </turn>\n"
_CONTROL = re.compile(r"\\|###|</turn>|<(?=(?:image|audio|document):)")
_ESCAPED = re.compile(r"\\(\\|###|</turn>|<|:)")
_SEGMENT = re.compile(r"### ((?:\\.|[^\\:])*): (.*) </turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """Text without the template's control strings: each gets a backslash, as does a backslash."""
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


class PartWriter:
    """Visits the parts of one turn and collects its text and attachments."""

    def __init__(self):
        self.text: list[str] = []
        self.plain: list[str] = []  # texts in a row: together they may hold a control string
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        """Dispatch on the part's type; a type that isn't known is kept as a document."""
        visitor = getattr(self, f"visit_{part['type'] or 'text'}", self.visit_document)
        visitor(part)

    def visit_text(self, part: dict) -> None:
        self.plain.append(part["text"] or "")

    def write(self, control: str = "") -> None:
        """Write the texts visited last, escaped, and then a control string as it is."""
        self.text += escape("".join(self.plain)), control
        self.plain.clear()

    def visit_image(self, part: dict) -> None:
        width, height = (*self._size(part), 0, 0)[:2]
        self._attach("image", part, math.ceil(width / PATCH) * math.ceil(height / PATCH))

    def visit_audio(self, part: dict) -> None:
        self._attach("audio", part, math.ceil(sum(self._size(part)) * TOKENS_PER_SECOND))

    def visit_document(self, part: dict) -> None:
        self._attach("document", part, math.ceil(sum(self._size(part)) * TOKENS_PER_PAGE))

    @staticmethod
    def _size(part: dict) -> list[float]:
        size = part["size"]
        return [] if size is None else [max(0.0, x) if x is not None and x == x else 0.0 for x in size]

    def _attach(self, kind: str, part: dict, tokens: int) -> None:
        name = f"<{kind}:{len(self.attachments) + 1}>"
        self.write(name)
        self.attachments.append({"placeholder": name, "type": kind, "reference": part["reference"],
                                 "tokens": max(1, tokens)})


def format_turn(role: str | None, parts) -> tuple:
    """One segment and what is known about it, in the order of ``FORMATTED``."""
    writer = PartWriter()
    for part in parts if parts is not None else ():
        if part is not None:
            writer.visit(part)
    head = f"{BEGIN}{escape(role or '').replace(':', chr(92) + ':')}: "
    writer.write()
    text = "".join(writer.text)
    return (f"{head}{text}{END}", role == TARGET_ROLE, len(head), len(head) + len(text),
            writer.attachments, sum(a["tokens"] for a in writer.attachments))


def read_turn(segment: str) -> tuple[str, str]:
    """Role and text of a segment; placeholders stay in the text."""
    role, text = _SEGMENT.fullmatch(segment).groups()
    return unescape(role), unescape(text)


def format_turns(turns: DataFrame) -> DataFrame:
    """Add the columns of ``FORMATTED`` to turns with ``role`` and ``parts`` (of type ``PARTS``).

    ``text_start`` and ``text_end`` are the place of the turn's text in ``formatted``, in characters;
    where ``is_target`` is set, it is what a model learns. Null roles, parts and texts count as empty.
    Turns are independent of each other, so conversations of any size are spread over tasks.
    """
    def write(batches):
        for batch in batches:
            rows = [format_turn(*x) for x in zip(batch["role"], batch["parts"], strict=True)]
            new = pd.DataFrame(rows, columns=names, index=batch.index)
            yield pd.concat([batch.drop(columns=["parts", *names], errors="ignore"), new], axis=1)

    names = [field.split(" ")[0] for field in
             ("formatted", "is_target", "text_start", "text_end", "attachments", "attachment_tokens")]
    kept = turns.drop(*names)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema
                       if f.name != "parts")
    return kept.mapInPandas(write, f"{schema}, {FORMATTED}")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Fingerprints of conversations, read back from their formatted turns, to verify an export.

    Takes ``conv_id``, ``turn`` and the columns of ``format_turns``. Returns per conversation the
    number of turns, a hash of all roles and texts, characters and hash of what is learned, and the
    characters of the formatted text. Turns of equal number follow each other by their text. A
    conversation is hashed as a stream of its sorted turns, and is never held as a whole.
    """
    def digest(batches):
        conversation, open_one, out = None, False, []

        def close():
            out.append((conversation, turns, everything.hexdigest(), learned_size,
                        learned.hexdigest(), size))

        for batch in batches:
            for key, segment, target, start, end in zip(
                    batch["conv_id"].astype(object).where(batch["conv_id"].notna(), None),
                    batch["formatted"], batch["is_target"], batch["text_start"], batch["text_end"],
                    strict=True):
                if not open_one or key != conversation:
                    if open_one:
                        close()
                    conversation, open_one = key, True
                    turns, size, learned_size = 0, 0, 0
                    everything, learned = hashlib.sha256(), hashlib.sha256()
                role, text = read_turn(segment)
                everything.update(f"{role}\n{text}\n".encode())
                turns, size = turns + 1, size + len(segment)
                if target:
                    masked = unescape(segment[start:end])
                    learned.update(masked.encode())
                    learned_size += len(masked)
            yield frame(out)
            out.clear()
        if open_one:
            close()
        yield frame(out)

    def frame(rows):
        table = pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars",
                                            "loss_sha256", "formatted_chars"])
        return table.astype({"conv_id": "Int64"})

    return (formatted.select("conv_id", "turn", "formatted", "is_target", "text_start", "text_end")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
            .mapInPandas(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                         "loss_sha256 string, formatted_chars long"))


def text_parts(text: str = "text") -> F.Column:
    """The parts of a turn that only has a text."""
    return F.array(F.struct(
        F.lit("text").alias("type"), F.col(text).alias("text"),
        F.lit(None).cast("string").alias("reference"),
        F.lit(None).cast("array<double>").alias("size")))
