"""Encoding and decoding with SentencePiece vocabularies of the merge type.

A text starts as single characters. An agenda holds every adjacent pair that forms a piece; the
pair of the best score merges first, the leftmost of equals, until none is left. No merge reaches
over a place that no piece spans, so texts are cut there and the ids of short parts are remembered.
The short parts that are new in a batch of texts are merged together. Every part that a task meets for
the first time is also encoded by the sentencepiece library, a batch at a time, and a difference is
an error.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from duskfall.llm.merging import MOST_SYMBOLS, Merges, split_ids
from duskfall.llm.words import portions

SPACE = "▁"  # how vocabularies write a space
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
CACHED_PARTS = 400_000
CACHED_CHARACTERS = 64
SHORT = 50
NEVER = 1 << 62
PLACE_BITS, LENGTH_BITS = 31, 8
MOST_PLACES, MOST_LENGTH = (1 << PLACE_BITS) - 1, (1 << LENGTH_BITS) - 1

codecs.register_error("each_byte", lambda e: ("\ufffd" * (e.end - e.start), e.end))


class Vocabulary(dict):
    """Ids of text parts as little-endian 32-bit integers; unknown parts are encoded when asked for."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        self.library = model = SentencePieceProcessor(model_file=path)
        probe = model.normalize("Ａ  b ").replace(SPACE, " ")
        if probe.lstrip() != "Ａ  b ":
            raise ValueError("only vocabularies that leave texts as they are can be used")
        self.prefix = " " if probe[0] == " " else ""
        ids = range(model.get_piece_size())
        pieces = model.id_to_piece(list(ids))
        merged = [i for i in ids if not (model.is_control(i) or model.is_byte(i)
                                         or model.is_unknown(i) or model.is_unused(i))]
        self.pieces = {pieces[i].replace(SPACE, " "): i for i in merged}
        scores = {score: rank for rank, score in enumerate(
            sorted({model.get_score(i) for i in merged}, reverse=True))}
        self.ranks = {piece: scores[model.get_score(i)] for piece, i in self.pieces.items()
                      if 1 < len(piece) <= MOST_LENGTH}
        self.order = {piece: (rank << PLACE_BITS + LENGTH_BITS) + len(piece)
                      for piece, rank in self.ranks.items()}
        self.bytes = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.parts = re.compile(self._part_pattern(), re.DOTALL)
        self.characters, self.merges = self._merges()
        self.new: list[tuple[str, bytes]] = []  # texts and the ids to be expected

    def _merges(self) -> tuple[np.ndarray, Merges]:
        """The id of each character, -1 for those without one, and the pairs of ids that merge."""
        alone = {ord(piece): i for piece, i in self.pieces.items() if len(piece) == 1}
        characters = np.full(max(alone, default=0) + 2, -1, dtype=np.int32)
        characters[list(alone)] = list(alone.values())
        find = self.pieces.get
        rows = [(left, right, self.pieces[piece], rank) for piece, rank in self.ranks.items()
                for i in range(1, len(piece))
                if (left := find(piece[:i])) is not None and (right := find(piece[i:])) is not None]
        return characters, Merges(*np.array(rows, dtype=np.int64).reshape(-1, 4).T,
                                  edge=self.library.get_piece_size())

    def _part_pattern(self) -> str:
        """Parts of a text that no merge connects, by the pairs of characters that pieces hold."""
        pairs = {piece[i:i + 2] for piece in self.pieces for i in range(len(piece) - 1)}
        if any(pair[1] == " " != pair[0] for pair in pairs):
            return ".+"
        ascii_only = [chr(i) for i in range(128) if chr(i) != " "]
        alone = re.escape("".join(c for c in ascii_only if not any(c in pair for pair in pairs)))
        follow = {pair[1] for pair in pairs if pair[0].isalpha()}
        ends = re.escape("".join(c for c in ascii_only if c not in follow))
        word = rf" ?[{LATIN}]++(?=[ {ends}]|\Z)"
        return rf"{word}| *[^ {alone}]+|[^ ]| +" if alone else rf"{word}| *[^ ]+| +"

    def __missing__(self, part: str) -> bytes:
        ids = array("i", self.merge(part)).tobytes()
        if part.startswith(self.prefix) and part != self.prefix:
            self.new.append((part[len(self.prefix):], ids))
        else:
            self.new.append((part, array("i", self.merge(self.prefix + part)).tobytes()))
        if len(self) < CACHED_PARTS and len(part) <= CACHED_CHARACTERS:
            self[part] = ids
        return ids

    def merge(self, part: str) -> list[int]:
        """The ids of one part."""
        symbols = self._merge_short(part) if len(part) <= SHORT else self._merge_long(part)
        ids = []
        for symbol in symbols:
            found = self.pieces.get(symbol)
            ids += [self.bytes[byte] for byte in symbol.encode()] if found is None else [found]
        return ids

    def _merge_short(self, part: str) -> list[str]:
        """The agenda is a list with the order of merging of each pair, in the order of the text."""
        find, symbols = self.ranks.get, list(part)
        agenda = [find(part[i:i + 2], NEVER) for i in range(len(part) - 1)]
        while agenda and (best := min(agenda)) < NEVER:
            i = agenda.index(best)
            del agenda[i]
            merged = symbols[i] = symbols[i] + symbols.pop(i + 1)
            if i:
                agenda[i - 1] = find(symbols[i - 1] + merged, NEVER)
            if i < len(agenda):
                agenda[i] = find(merged + symbols[i + 1], NEVER)
        return symbols

    def _merge_long(self, part: str) -> Iterator[str]:
        """The agenda is a heap, so that time grows little faster than the text. An entry is the
        pair's order of merging, its place and its length in one number; it is out of date if either
        symbol has changed since."""
        find, size = self.order.get, len(part)
        symbols, after, before = list(part), list(range(1, size + 1)), list(range(-1, size))
        agenda = [order + (i << LENGTH_BITS) for i in range(size - 1)
                  if (order := find(part[i:i + 2]))]
        heapify(agenda)
        while agenda:
            entry = heappop(agenda)
            left = entry >> LENGTH_BITS & MOST_PLACES
            right = after[left]
            if right == size or not symbols[left]:
                continue
            merged = symbols[left] + symbols[right]
            if len(merged) != entry & MOST_LENGTH:
                continue
            symbols[left], symbols[right] = merged, ""
            right = after[left] = after[right]
            if right < size:
                before[right] = left
                if order := find(merged + symbols[right]):
                    heappush(agenda, order + (left << LENGTH_BITS))
            left = before[left]
            if left >= 0 and (order := find(symbols[left] + merged)):
                heappush(agenda, order + (left << LENGTH_BITS))
        return filter(None, symbols)

    def _split(self, text: str) -> list[str]:
        return self.parts.findall(self.prefix + text.replace(SPACE, " ")) if text else []

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self._split(text)))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, checked against the library."""
        split = [self._split(text) for text in texts]
        new = self._merge_together(set().union(*split).difference(self))
        room = CACHED_PARTS - len(self)
        self.update(new)
        found = [b"".join(map(self.__getitem__, parts)) for parts in split]
        for part in list(new)[max(0, room):]:
            del self[part]
        self.check_new()
        return found

    def _merge_together(self, parts: set[str]) -> dict[str, bytes]:
        """The ids of the parts that are short and of known characters only."""
        prefix, size = self.prefix, len(self.prefix)
        parts = [part for part in parts if len(part) < MOST_SYMBOLS]
        inner = [part for part in parts if not part.startswith(prefix) or part == prefix]
        words = sorted({*parts, *[prefix + part for part in inner]}, key=len)
        if not words:
            return {}
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        codes = np.frombuffer("\n".join([*words, ""]).encode("utf-32-le"), "<u4")
        symbols = self.characters[np.minimum(codes, len(self.characters) - 1)]
        ends = np.cumsum(sizes + 1)
        symbols[ends - 1] = 0
        known = np.minimum.reduceat(symbols, ends - sizes - 1) >= 0
        ids = split_ids(*self.merges.apply(symbols[np.repeat(known, sizes + 1)], sizes[known]))
        merged = dict(zip(compress(words, known.tolist()), ids, strict=True))
        self.new += [(word[size:], ids) for word, ids in merged.items()
                     if word.startswith(prefix) and word != prefix]
        for part in {*words}.difference(parts):
            merged.pop(part, None)
        return merged

    def check_new(self) -> None:
        """Encode what is new since the last call with the library, and compare."""
        new, self.new = self.new, []
        found = self.library.encode([text for text, _ in new], num_threads=1)
        for (text, ids), expected in zip(new, found, strict=True):
            if ids != array("i", expected).tobytes():
                raise ValueError(f"the sentencepiece library encodes {text[:80]!r} otherwise")


@cache
def _vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def default_vocabulary() -> str:
    """``piece_bpe_32k.model`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(text: Column, vocabulary_file: str | None = None) -> Column:
    """The ids of whole texts as the sentencepiece library gives them, without begin and end ids.

    Null and empty texts have no ids. The vocabulary must be of the merge type and leave texts as
    they are; ``vocabulary_file`` defaults to ``default_vocabulary()``.
    """
    path = vocabulary_file or default_vocabulary()

    def run(texts: pa.Array) -> pa.Array:
        vocabulary, lists = _vocabulary(path), []
        for part in portions(texts, 1 << 20):
            lists += vocabulary.encode_all([text.decode() for text in part])
        ends = np.cumsum([0, *(len(ids) // 4 for ids in lists)])
        values = pa.Array.from_buffers(pa.int32(), int(ends[-1]),
                                       [None, pa.py_buffer(b"".join(lists))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    return F.arrow_udf(run, "array<int>")(text)


@cache
def _surfaces(path: str) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """What each id stands for in a text, which ids stand for nothing, and which start with a
    space of their own."""
    vocabulary = _vocabulary(path)
    model, count = vocabulary.library, vocabulary.library.get_piece_size()
    surfaces = [piece.replace(SPACE, " ").encode() for piece in model.id_to_piece(list(range(count)))]
    spaced = np.array([surface.startswith(b" ") for surface in surfaces])
    silent = np.array([model.is_control(i) for i in range(count)])
    for byte, i in enumerate(vocabulary.bytes):
        surfaces[i] = bytes([byte])
    surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
    return pa.array(surfaces, pa.binary()), silent, spaced


def decode(ids: Column, vocabulary_file: str | None = None) -> Column:
    """The text that each list of ids stands for, as the sentencepiece library gives it. A null
    or empty list is an empty text; every byte that is no part of a character becomes U+FFFD."""
    path = vocabulary_file or default_vocabulary()

    def run(lists: pa.Array) -> pa.Array:
        surfaces, silent, spaced = _surfaces(path)
        library, first_space = _vocabulary(path).library, bool(_vocabulary(path).prefix)
        lists = pc.fill_null(lists, pa.scalar([], lists.type))
        sizes, own = pc.list_value_length(lists).to_numpy(), lists.flatten().to_numpy()
        ends = np.cumsum(sizes)
        pieces = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()),
                                          surfaces.take(pa.array(own)))
        texts = []
        for data, low, high in zip(pc.binary_join(pieces, b"").to_pylist(), ends - sizes, ends,
                                   strict=True):
            if silent[own[low:high]].any():  # such ids keep the bytes on both sides apart
                texts.append(library.decode(own[low:high].tolist()))
                continue
            if first_space and low < high and spaced[own[low]]:
                data = data[1:]
            texts.append(data.decode(errors="each_byte"))
        return pa.array(texts, pa.string())

    return F.arrow_udf(run, "string")(ids)
