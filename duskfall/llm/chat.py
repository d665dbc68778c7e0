"""Chat conversations as training texts.

The text of a conversation is its turns between control strings that name their role, and the
loss mask holds the places of what the assistant says. Control strings inside a turn's text
are escaped by a backslash, and reading back removes it, so every text survives unchanged.

Texts are put together column by column: the lengths of all segments of a batch give their
places, and one gather copies headers, contents and ends into the buffer of the result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What opens and closes a turn; other roles are written with their name.
MARKS = {"user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>"), "system": ("[SYS]", "[/SYS]")}
OTHER_OPEN, NAME_END, OTHER_CLOSE = "[ROLE]", "[:]", "[/ROLE]"
CONTROLS = r"/?INST\]|/?SYS\]|/?ROLE\]|:\]|/?s>"
TO_ESCAPE = rf"([\[<]\\*)({CONTROLS})"
ESCAPED = re.compile(rf"([\[<]\\*)\\({CONTROLS})")
TURN = re.compile(r"\[INST\](?P<user>.*?)\[/INST\]|<s>(?P<assistant>.*?)</s>"
                  r"|\[SYS\](?P<system>.*?)\[/SYS\]"
                  r"|\[ROLE\](?P<role>.*?)\[:\](?P<other>.*?)\[/ROLE\]", re.DOTALL)
BATCH_BYTES = 1 << 22
DIGEST_TYPE = pa.struct([
    ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, TO_ESCAPE, r"\1\\\2")


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def _gather(source: np.ndarray, begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices of ``source`` from ``begin`` on, one after the other, in one new array."""
    ends = np.cumsum(sizes)
    shift = np.repeat(begin - (ends - sizes), sizes)
    return source[np.arange(len(shift)) + shift]


def assemble(roles: pa.Array, texts: pa.Array, first: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Formatted conversations and their loss spans (byte offsets in UTF-8).

    Conversation i has the turns from ``first[i]`` to before ``first[i + 1]``."""
    kinds = pc.dictionary_encode(roles)
    names = kinds.dictionary.to_pylist()
    safe = escape(pa.array(names, pa.string())).to_pylist()
    marks = [MARKS.get(name, (OTHER_OPEN + plain + NAME_END, OTHER_CLOSE))
             for name, plain in zip(names, safe, strict=True)]
    pieces = [mark.encode() for pair in marks for mark in pair]
    contents = escape(texts).cast(pa.large_binary())
    ends = np.frombuffer(contents.buffers()[1], dtype=np.int64)[
        contents.offset:contents.offset + len(contents) + 1]
    data = contents.buffers()[2]
    source = np.concatenate((np.frombuffer(b"".join(pieces), np.uint8),
                             np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)))
    mark_sizes = np.array([len(piece) for piece in pieces], dtype=np.int64)
    mark_begin = np.cumsum(mark_sizes) - mark_sizes
    kind = kinds.indices.to_numpy().astype(np.int64)
    sizes = np.column_stack((mark_sizes[2 * kind], np.diff(ends), mark_sizes[2 * kind + 1]))
    begin = np.column_stack((mark_begin[2 * kind], ends[:-1] + mark_sizes.sum(),
                             mark_begin[2 * kind + 1]))
    turn_ends = np.concatenate(([0], np.cumsum(sizes.sum(axis=1))))
    whole = _gather(source, begin.ravel(), sizes.ravel())
    formatted = pa.Array.from_buffers(pa.large_string(), len(first) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(turn_ends[first])), pa.py_buffer(whole)])
    says = np.flatnonzero(kind == names.index("assistant")) if "assistant" in names else (
        np.zeros(0, dtype=np.int64))
    owner = np.searchsorted(first, says, side="right") - 1
    start = turn_ends[says] + sizes[says, 0] - turn_ends[first[owner]]
    spans = pa.StructArray.from_arrays([pa.array(start), pa.array(start + sizes[says, 1])],
                                       names=["start", "end"])
    return (formatted.cast(pa.string()),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(says, first), pa.int32()), spans))


def format_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: ``conv_id``, ``text`` and ``loss_spans``.

    Turns are ordered by ``turn`` (null first), then by role and text, so ties and repeated
    rows have one order. A null text is empty, a null role an empty name, and turns of a null id
    form one conversation. One conversation, as one text, is held by one task."""
    kind = turns.schema[id_col].dataType.simpleString()
    rows = turns.select(F.col(id_col).alias("id"), F.col("turn"),
                        F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    return (rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text")
            .select("id", "role", "text")
            .mapInArrow(_conversations, f"{id_col} {kind}, text string, "
                                        "loss_spans array<struct<start: bigint, end: bigint>>"))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        low = 0
        while low < batch.num_rows:
            part = batch.slice(low, 1024)
            low += part.num_rows
            held.append(part)
            if sum(piece.nbytes for piece in held) >= BATCH_BYTES:
                done, held = _split_last(pa.Table.from_batches(held))
                if done.num_rows:
                    yield _formatted(done)
    if held:
        yield _formatted(pa.Table.from_batches(held))


def _changes(ids: pa.Array) -> np.ndarray:
    """Where a new id begins in a sorted column."""
    codes = pc.dictionary_encode(ids, null_encoding="encode").indices.to_numpy()
    return np.concatenate(([0], np.flatnonzero(codes[1:] != codes[:-1]) + 1))


def _split_last(table: pa.Table) -> tuple[pa.Table, list[pa.RecordBatch]]:
    """Whole conversations, and the rows of the last one, which may go on."""
    last = int(_changes(table.column("id").combine_chunks())[-1])
    return table.slice(0, last), table.slice(last).to_batches()


def _formatted(table: pa.Table) -> pa.RecordBatch:
    ids, roles, texts = (table.column(name).combine_chunks() for name in ("id", "role", "text"))
    first = _changes(ids)
    text, spans = assemble(roles, texts, np.append(first, len(ids)))
    return pa.RecordBatch.from_arrays([ids.take(pa.array(first)), text, spans],
                                      names=["id", "text", "loss_spans"])


def read_turns(text: str) -> list[tuple[str, str]]:
    """The role and text of every turn of a formatted conversation."""
    turns = []
    for found in TURN.finditer(text):
        if found.lastgroup == "other":
            turns.append((unescape(found["role"]), unescape(found["other"])))
        else:
            turns.append((found.lastgroup, unescape(found[found.lastgroup])))
    return turns


def read_loss(text: str, spans: list[dict]) -> str:
    """All text under the loss mask of a formatted conversation."""
    data = text.encode()
    return "".join(unescape(data[span["start"]:span["end"]].decode()) for span in spans)


def _digest(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, places in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        turns, loss = read_turns(text), read_loss(text, places)
        told = "".join(f"{role}\n{said}\n" for role, said in turns)
        rows.append({"n_turns": len(turns), "turns_sha256": hashlib.sha256(told.encode()).hexdigest(),
                     "loss_chars": len(loss), "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(),
                     "formatted_chars": len(text)})
    return pa.array(rows, DIGEST_TYPE)


def digests(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What formatted conversations hold when they are read back: ``n_turns``, a digest of all
    roles and texts, the characters under the loss mask and their digest, and the length."""
    kind = ("struct<n_turns: bigint, turns_sha256: string, loss_chars: bigint, "
            "loss_sha256: string, formatted_chars: bigint>")
    return (formatted.select(F.col(id_col), F.arrow_udf(_digest, kind)("text", "loss_spans")
                             .alias("read")).select(id_col, "read.*"))
