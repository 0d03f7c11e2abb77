"""Format conversations as training text with a loss mask, and read them back."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.llm.chat_template import compile_template
from shopstar.llm.rows import map_rows

TURNS = """{% for turn in turns %}<turn>{{ turn.role | label }}
{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}\
{% else %}{{ turn.text | escape }}{% endif %}</turn>
{% endfor %}"""
"""Each turn between <turn> and </turn>, its role on the first line; assistants' texts are learned."""

ESCAPES = {"\\": "\\\\", "<": "\\l", "\n": "\\n"}
"""What stands for the characters that control strings are made of. In texts, line ends stay as they are."""

FORMATTED = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("formatted", pa.string()),
        ("learned", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ]
)
DIGESTS = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
    ]
)


def escape(text: str) -> str:
    """Write a text so that no control string can occur in it."""
    return text.replace("\\", ESCAPES["\\"]).replace("<", ESCAPES["<"])


def label(text: str) -> str:
    """Escape a text and keep it on one line."""
    return escape(text).replace("\n", ESCAPES["\n"])


def unescape(text: str) -> str:
    """The text that `escape` or `label` was given."""
    if "\\" not in text:
        return text
    plain = {written[1]: char for char, written in ESCAPES.items()}
    return re.sub(r"\\(.)", lambda found: plain[found[1]], text, flags=re.DOTALL)


def format_conversations(turns: DataFrame, template: str = TURNS) -> DataFrame:
    """Render each conversation of (conv_id, turn, role, text) through a chat template.

    Returns conv_id, the formatted text and the spans, in code points, that a
    model learns to produce. Turns are taken by number; rows that share a number
    are all kept, by role and text, with those without a number first. A null
    role or text counts as empty, other columns are ignored, and an empty table
    gives an empty result.

    Turns are sorted by Spark and stream through the template, so a task holds
    no more of a conversation than the text it returns for it.
    """

    def render(rows: Iterator[tuple]) -> Iterator[tuple]:
        compiled = compile_template(template, {"escape": escape, "label": label})
        for conv_id, group in groupby(rows, key=lambda row: row[0]):
            parts: list[str] = []
            learned: list[dict[str, int]] = []
            at = 0
            for text, is_learned in compiled(turns=({"role": role, "text": text} for _, role, text in group)):
                parts.append(text)
                if is_learned:
                    learned.append({"start": at, "end": at + len(text)})
                at += len(text)
            yield conv_id, "".join(parts), learned

    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    ordered = turns.select("conv_id", "turn", role, text).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return map_rows(ordered.select("conv_id", "role", "text"), render, FORMATTED)


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """The role and text of each turn in a text that the `TURNS` template made."""
    for turn in re.finditer(r"<turn>([^<\n]*)\n([^<]*)</turn>\n", formatted):
        yield unescape(turn[1]), unescape(turn[2])


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and return digests of their turns and of the learned text.

    `turns_sha256` covers role, line end, text, line end of every turn;
    `loss_sha256` covers the learned texts, one after another.
    """

    def read(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, text, learned in rows:
            turns, loss, n_turns, loss_chars = hashlib.sha256(), hashlib.sha256(), 0, 0
            for role, said in read_turns(text):
                turns.update(f"{role}\n{said}\n".encode())
                n_turns += 1
            for span in learned:
                said = unescape(text[span["start"] : span["end"]])
                loss.update(said.encode())
                loss_chars += len(said)
            yield conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), len(text)

    return map_rows(formatted, read, DIGESTS)
