import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from duskfall.llm import piece_tokenizer as T
from tests.llm.tables import no_documents, odd_documents


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=T.default_vocabulary())


def encoded(docs):
    return docs.select("text", T.encode(F.col("text")).alias("ids")).collect()


def test_ids_are_those_of_the_library(spark, data_dir, library):
    for docs in (odd_documents(spark), spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")):
        for row in encoded(docs):
            assert row.ids == library.encode(row.text or "")
    assert encoded(no_documents(spark)) == []


def test_texts_of_any_characters(library):
    vocabulary, rng = T.Vocabulary(T.default_vocabulary()), random.Random(3)
    signs = [*"aAbehtT  \n\t\r.,'-019<>s/_▁éß中文😀\x00\x7f", "the", "tion", "  ", " ▁", "</s>", "<0x0A>"]
    for _ in range(20_000):
        text = "".join(rng.choices(signs, k=rng.randint(0, 25)))
        assert [int.from_bytes(vocabulary.encode(text)[i:i + 4], "little")
                for i in range(0, len(vocabulary.encode(text)), 4)] == library.encode(text)
    vocabulary.check_new()


def test_a_long_text_without_spaces(library):
    text = "".join(random.Random(4).choices("theandtion", k=200_000))
    vocabulary = T.Vocabulary(T.default_vocabulary())
    assert vocabulary.merge(" " + text) == library.encode(text)
    for size in range(T.SHORT - 3, T.SHORT + 4):
        assert vocabulary.merge(" " + text[:size]) == library.encode(text[:size])


def test_a_difference_from_the_library_is_an_error():
    vocabulary = T.Vocabulary(T.default_vocabulary())
    vocabulary.ranks.clear()
    vocabulary.encode("the")
    with pytest.raises(ValueError, match="'the'"):
        vocabulary.check_new()


def test_any_ids_decode_as_in_the_library(spark, library):
    rng = random.Random(5)
    rows = [[rng.choice([rng.randrange(32_000), rng.randrange(262)]) for _ in range(rng.randint(0, 9))]
            for _ in range(3000)]
    rows += [library.encode(text) for text in (" ", "  a", "a\nb ", "中😀é")]
    found = spark.createDataFrame([(row,) for row in rows] + [(None,)], "ids array<int>").select(
        "ids", T.decode(F.col("ids")).alias("text")).collect()
    for row in found:
        assert row.text == (library.decode(row.ids) if row.ids else "")


def test_new_short_parts_are_merged_together(library, monkeypatch):
    vocabulary = T.Vocabulary(T.default_vocabulary())
    texts = ["Neverheardof words, élan thestththe", "", " "]
    monkeypatch.setattr(vocabulary, "merge", None)
    found = [np.frombuffer(ids, "<i4").tolist() for ids in vocabulary.encode_all(texts)]
    assert found == [library.encode(text) for text in texts]
