"""Chat transcripts as training text with a loss mask.

A declarative template gives each role its opening and closing marks and says
whether its text counts for the loss.  A finite-state machine over the roles
reads the turns in order, reports whether their order is valid and emits text
segments, each with a loss flag.  Control strings inside a text are escaped, so
the formatted text can be read back without loss.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Marks around each role's text, the roles that are learnt, and the valid role order.

    ``marks`` maps a role to its opening and closing string.  A role outside it
    is written with ``other`` and its name, escaped, between the two opening
    strings.  ``follows`` maps a role to the roles that may come after it; the
    key ``""`` is the start.
    """

    marks: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>"),
    })
    other: tuple[str, str, str] = ("<role>", "</role>", "</turn>")
    learnt: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",),
    })

    @property
    def control_strings(self) -> list[str]:
        return [*(m for pair in self.marks.values() for m in pair), *self.other]


class Codec:
    """Escapes and unescapes texts, and splits formatted text into turns.

    A backslash follows every character that begins a control string and every
    backslash.  So no control string is left in an escaped text, not even for a
    tokenizer that looks for them anywhere, nor where a text meets a mark.
    """

    ESCAPE = "\\"

    def __init__(self, template: Template) -> None:
        if any(len(s) < 2 or self.ESCAPE in s for s in template.control_strings):
            raise ValueError("control strings need two characters or more and no backslash")
        self.template = template
        firsts = "".join(sorted({s[0] for s in template.control_strings} | {self.ESCAPE}))
        self._special = re.compile(f"([{re.escape(firsts)}])")
        self._escaped = re.compile(rf"([{re.escape(firsts)}])\\")
        self._opening = {opening: role for role, (opening, _) in template.marks.items()}

    def escape(self, text: str) -> str:
        return self._special.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(r"\1", text)

    def segments(self, role: str | None, text: str) -> list[tuple[str, bool]]:
        """Opening mark, text and closing mark of a turn; only a learnt role's text has the loss flag."""
        if role in self.template.marks:
            opening, closing = self.template.marks[role]
        else:
            before, after, closing = self.template.other
            opening = f"{before}{'' if role is None else '=' + self.escape(role)}{after}"
        return [(opening, False), (self.escape(text), role in self.template.learnt), (closing, False)]

    def parse(self, segments: Iterable[tuple[str, bool]]) -> Iterator[tuple[str | None, str, str]]:
        """``(role, text, text under the loss mask)`` of each turn, read from formatted segments."""
        opening = None
        body: list[tuple[str, bool]] = []
        before, after, end = self.template.other
        for text, loss in segments:
            if opening is None:
                opening = text
                role = self._opening.get(text)
                closing = self.template.marks[role][1] if role is not None else end
                if role is None:
                    name = text.removeprefix(before).removesuffix(after)
                    role = self.unescape(name[1:]) if name else None
            elif text == closing and not loss:
                yield role, self.unescape("".join(t for t, _ in body)), self.unescape("".join(t for t, on in body if on))
                opening, body = None, []
            else:
                body.append((text, loss))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)


_SEGMENTS = pa.schema([("conv_id", pa.int64()), ("turn_no", pa.int64()), ("part", pa.int64()), ("segment", pa.string()), ("loss", pa.bool_()), ("valid", pa.bool_())])


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Segments ``(conv_id, turn_no, part, segment, loss, valid)`` of every conversation, in order.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A conversation's
    rows stay together and sorted within one partition and are streamed, so a
    very long conversation needs no more memory than a short one.  ``turn_no`` and
    ``part``, the segment's place in its turn, count from 0, so that stored
    segments can be put back in order.  ``valid`` says whether the roles so far follow the
    template's order; invalid conversations are formatted all the same.

    * Rows are ordered by turn, then role, then text; a NULL turn comes first.
    * A NULL text is empty; a NULL or unknown role keeps its name in the marks.
    * Rows without ``conv_id`` form one conversation with a NULL id.
    * Repeated rows are turns of their own; other columns are ignored.
    """
    codec = Codec(template)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            current, turn_no, state, valid = object(), 0, "", True
            for batch in batches:
                for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    if conv_id != current:
                        current, turn_no, state, valid = conv_id, 0, "", True
                    valid = valid and role in template.follows.get(state, ())
                    for part, (segment, loss) in enumerate(codec.segments(role, text or "")):
                        yield conv_id, turn_no, part, segment, loss, valid
                    state, turn_no = role or "", turn_no + 1

        return _batches(rows(), _SEGMENTS)

    ordered = (
        turns.select(F.col("conv_id").cast("long"), "turn", "role", "text")
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    return ordered.select("conv_id", "role", "text").mapInArrow(
        run, "conv_id long, turn_no long, part long, segment string, loss boolean, valid boolean"
    )


_DIGESTS = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("valid", pa.bool_()),
])


def read_back(segments: DataFrame, template: Template = Template()) -> DataFrame:
    """Parse formatted conversations and digest what they say, one row per conversation.

    ``segments`` come straight from ``format_conversations``, whose partitions
    hold whole conversations in order; stored ones are first repartitioned by
    ``conv_id`` and sorted by ``conv_id``, ``turn_no`` and ``part`` within partitions.  ``turns_sha256`` covers role,
    line feed, text, line feed of every turn (a NULL role is empty), and
    ``loss_sha256`` all text under the loss mask.
    """
    codec = Codec(template)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations() -> Iterator[tuple]:
            stream = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
            row = next(stream, None)
            while row is not None:
                conv_id, size, valid = row[0], 0, True

                def own() -> Iterator[tuple[str, bool]]:
                    nonlocal row, size, valid
                    while row is not None and row[0] == conv_id:
                        size, valid = size + len(row[1]), row[3]
                        yield row[1], row[2]
                        row = next(stream, None)

                every, learnt, n_turns, loss_chars = sha256(), sha256(), 0, 0
                for role, text, under_loss in codec.parse(own()):
                    every.update(f"{role or ''}\n{text}\n".encode("utf-8", "surrogatepass"))
                    learnt.update(under_loss.encode("utf-8", "surrogatepass"))
                    n_turns, loss_chars = n_turns + 1, loss_chars + len(under_loss)
                yield conv_id, n_turns, every.hexdigest(), loss_chars, learnt.hexdigest(), size, valid

        return _batches(conversations(), _DIGESTS)

    return segments.select("conv_id", "segment", "loss", "valid").mapInArrow(
        run,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, valid boolean",
    )
