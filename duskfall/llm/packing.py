"""Packing of tokenized documents into training sequences.

Documents are cut into pieces no longer than a sequence, and each piece goes to the open
sequence that it fills best. Only a fixed number of sequences is open at a time; when one more
is needed, the fullest closes. Tokenizing and packing stream through each partition, so no
text is shuffled and memory does not grow with the data.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duskfall.llm.merging import MOST_SYMBOLS, Merges, split_ids
from duskfall.llm.words import give_memory_back

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 1024
CACHED_PARTS = 50_000
MET_PLACES = 1 << 21
AFTER_LETTER = re.compile(rb"[.,!*$%&#](?<=[a-z].)")
# Words of the letters A to Z and of Latin-1, in UTF-8.
LATIN_WORD = re.compile(rb"(?:[a-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]){1,%d}" % (MOST_SYMBOLS // 2)).fullmatch
LATIN_BYTES = [*range(97, 123), 0xC3, *range(0x9F, 0xB7), *range(0xB8, 0xC0)]
# Byte-level vocabularies write the bytes that are no visible Latin-1 character as others from U+0100.
BYTE_SIGNS = {byte: chr(256 + i) for i, byte in enumerate(
    [*range(33), *range(127, 161), 173])}
PARTITION_SEQUENCES = 2**33
GROUP_BYTES = 1 << 18
PARTS_AT_ONCE = 4096
# The rules of tokenizers whose words can be encoded one by one, as their files state them.
WORD_NORMALIZER = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"}]}
WORD_SPLITTER = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "behavior": "Removed", "invert": True, "pattern": {
        "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}


class WholeTextTokenizer:
    """Ids of whole texts, as little-endian unsigned 32-bit integers, by any tokenizer."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer

    def encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
                for text in texts]


class WordTokenizer:
    """The same ids, faster, for tokenizers that ``splits_words`` accepts.

    Such a tokenizer ignores case and white space, and no token reaches over a space or from a
    letter into punctuation. So a text's ids are those of its parts in order, and the ids of
    a part that comes again are remembered. Of the parts that are new to a group of texts, short
    words of Latin letters are merged together and the tokenizer encodes the others. A long
    text goes through in several groups, so memory doesn't follow its length.
    """

    def __init__(self, tokenizer, merges: tuple[np.ndarray, Merges]):
        self.tokenizer = tokenizer
        self.letters, self.merges = merges
        self.known: dict[bytes, bytes] = {}
        self.met = bytearray(MET_PLACES)

    def _remember(self, ids: dict[bytes, bytes]) -> None:
        """Keep the parts that were new before too; most parts that occur once never come again."""
        for part, found in ids.items():
            place = hash(part) % MET_PLACES
            if self.met[place]:
                self.known[part] = found
            else:
                self.met[place] = 1

    def _ids(self, parts: list[bytes]) -> dict[bytes, bytes]:
        words = [part.decode() for part in parts]
        found = self.tokenizer.encode("\n".join(words), add_special_tokens=False)
        ids = np.array(found.ids, dtype="<u4")
        at = np.array(found.offsets, dtype=np.int64).reshape(-1, 2)[:, 0]
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        ends = np.searchsorted(at, np.cumsum(sizes + 1)).tolist()
        data = ids.tobytes()
        return {part: data[4 * low:4 * high]
                for part, low, high in zip(parts, [0, *ends[:-1]], ends, strict=True)}

    def _word_ids(self, words: list[bytes]) -> dict[bytes, bytes]:
        """The ids of words that ``LATIN_WORD`` accepts."""
        if not words:
            return {}
        words.sort(key=len)
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        data = np.frombuffer(b"\n".join([*words, b""]), dtype=np.uint8)
        large = (data[1:] < 0xA0) & (data[:-1] == 0xC3) & (data[1:] != 0x9F)
        data = data + 32 * np.append(False, large).astype(np.uint8)
        symbols, last = self.letters[0][data], np.cumsum(sizes + 1) - 2
        symbols[last] = self.letters[1][data[last]]
        return dict(zip(words, split_ids(*self.merges.apply(symbols, sizes)), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        out: list[list[bytes]] = [[] for _ in texts]
        for group in _groups(texts):
            split = [data.split(b" ") for _, data in group]
            new = set().union(*split).difference(self.known)
            words = [part for part in new if LATIN_WORD(part)]
            others = list(new.difference(words))
            ids = self._word_ids(words)
            for at in range(0, len(others), PARTS_AT_ONCE):
                ids |= self._ids(others[at:at + PARTS_AT_ONCE])
            self.known |= ids
            for (number, _), parts in zip(group, split, strict=True):
                out[number].append(b"".join(map(self.known.__getitem__, parts)))
            for part in ids:
                del self.known[part]
            if len(self.known) < CACHED_PARTS:
                self._remember(ids)
        return [b"".join(found) for found in out]


@cache
def _word_merges(path: str) -> tuple[np.ndarray, Merges] | None:
    """For every byte the symbol of a letter inside of a word and at its end, and the pairs that
    merge; nothing if the tokenizer's words don't follow from these alone."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    vocabulary, end = model["vocab"], model["end_of_word_suffix"] or ""
    if model["type"] != "BPE" or any(model[name] for name in (
            "dropout", "continuing_subword_prefix", "ignore_merges")):
        return None
    letters = np.zeros((2, 256), dtype=np.int32)
    for byte in LATIN_BYTES:
        sign = BYTE_SIGNS.get(byte, chr(byte))
        if not {sign, sign + end} <= vocabulary.keys():
            return None
        letters[:, byte] = vocabulary[sign], vocabulary[sign + end]
    pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
    rows = np.array([(vocabulary[left], vocabulary[right], vocabulary[left + right], rank)
                     for rank, (left, right) in enumerate(pairs)], dtype=np.int64).reshape(-1, 4)
    return letters, Merges(*rows.T, edge=max(vocabulary.values()) + 1)


def splits_words(tokenizer) -> bool:
    """Whether a tokenizer treats case, spaces and words as ``WordTokenizer`` relies on."""
    rules = [part and json.loads(part.__getstate__())
             for part in (tokenizer.normalizer, tokenizer.pre_tokenizer)]
    added = tokenizer.get_added_tokens_decoder().values()
    return rules == [WORD_NORMALIZER, WORD_SPLITTER] and all(
        token.content.startswith("<|") for token in added)


def load_tokenizer(path: str) -> WordTokenizer | WholeTextTokenizer:
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    merges = _word_merges(path) if splits_words(tokenizer) else None
    return WordTokenizer(tokenizer, merges) if merges else WholeTextTokenizer(tokenizer)


def _groups(texts: list[str]) -> Iterator[list[tuple[int, bytes]]]:
    """The texts' numbers and prepared bytes, in groups of about ``GROUP_BYTES``. Longer texts are
    cut at spaces."""
    group, size = [], 0
    for number, text in enumerate(texts):
        data, at = _prepared(text), 0
        while at >= 0:
            cut = data.find(b" ", at + GROUP_BYTES)
            part = data[at:] if cut < 0 else data[at:cut]
            group.append((number, part))
            size += len(part)
            at = cut if cut < 0 else cut + 1
            if size >= GROUP_BYTES:
                yield group
                group, size = [], 0
    if group:
        yield group


def _prepared(text: str) -> bytes:
    """The text with a space between any two of its parts."""
    data = text.encode().replace(b"\n", b" ")
    if b"<|" not in data:  # special tokens are written with <| and in lower case
        data = data.lower()
    return AFTER_LETTER.sub(rb" \g<0>", data)


class OpenSequences:
    """Best fit over a bounded number of open sequences.

    Bit ``f`` of ``free`` is set while some open sequence has room for exactly ``f`` tokens, so
    the fullest one that still takes a piece is the lowest set bit from the piece's length on.
    """

    def __init__(self, size: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES):
        self.size, self.most_open = size, most_open
        self.free, self.by_free = 0, defaultdict(list)
        self.n_open = self.n_made = 0

    def _take(self, room: int) -> int:
        held = self.by_free[room]
        sequence = held.pop()
        if not held:
            self.free ^= 1 << room
        self.n_open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that a piece goes to, and its offset there."""
        fitting = self.free >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            room, sequence = self.size, self.n_made
            self.n_made += 1
        left = room - length
        if left:
            if self.n_open == self.most_open:
                self._take((self.free & -self.free).bit_length() - 1)
            self.by_free[left].append(sequence)
            self.free |= 1 << left
            self.n_open += 1
        return sequence, self.size - room


def pack(docs: DataFrame, tokenizer_file: str | None = None, end_id: int = 0,
         size: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start`` (tokens of the document before it),
    ``length``, ``ids_crc32``, ``sequence_id``, ``offset`` and the token ``ids`` themselves.

    A document is its tokens and then ``end_id``; only one longer than a sequence is cut. A
    null or empty text is ``end_id`` alone. Repeated rows are packed as often as they occur; a
    null id stays null. ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that
    the environment variable TOKENIZER_DIR names. Columns that are not read may have any names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, opened = load_tokenizer(path), OpenSequences(size, most_open)
        base = TaskContext.get().partitionId() * PARTITION_SEQUENCES
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                keys = part.column(0).to_pylist()
                texts = [text or "" for text in part.column(1).to_pylist()]
                rows = []
                for key, found in zip(keys, tokenizer.encode(texts), strict=True):
                    ids = found + end
                    for piece, at in enumerate(range(0, len(ids), 4 * size)):
                        own = ids[at:at + 4 * size]
                        sequence, offset = opened.place(len(own) // 4)
                        rows.append((key, piece, at // 4, len(own) // 4, zlib.crc32(own),
                                     base + sequence, offset, own))
                yield _batch(rows, part.schema.field(0).type)
        del tokenizer, opened
        give_memory_back()

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        run, f"{id_col} {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, "
             "sequence_id bigint, offset bigint, ids array<int>")


def _batch(rows: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
    *columns, ids = zip(*rows, strict=True)
    lengths = pa.array([0, *columns[3]], pa.int32())
    values = pa.Array.from_buffers(pa.int32(), sum(columns[3]),
                                   [None, pa.py_buffer(b"".join(ids))])
    kinds = [key_type, pa.int32(), *[pa.int64()] * 5]
    arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
    ends = pa.compute.cumulative_sum(lengths)
    return pa.RecordBatch.from_arrays(
        [*arrays, pa.ListArray.from_arrays(ends, values)],
        names=["key", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "ids"])
