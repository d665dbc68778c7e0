import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

from duskfall.llm.packing import OpenSequences, WordTokenizer, load_tokenizer, pack
from tests.llm.tables import no_documents, odd_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_remembered_parts_give_the_ids_of_whole_texts(spark, data_dir):
    texts = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    texts += ["", "Don't WE'RE x́ ́a <|endoftext|>b <|ENDOFTEXT|> A.B,c!!?", "　x\x85y\tz \x0b é",
              "ΣΑΣ İI ﬁ 123 4x 日本語。 a…b", "'s'S it's.'t", "\n\n a\r\nb ",
              "Long, text.  " * 90_000, "x" * 1_200_000 + " y  "]
    tokenizer, fast = Tokenizer.from_file(FILE), load_tokenizer(FILE)
    assert isinstance(fast, WordTokenizer)
    for _ in range(2):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in fast.encode(texts)]
        assert found == [ids_of(tokenizer, text) for text in texts]


def test_pieces_hold_all_tokens_once_and_fill_sequences_without_gaps(spark):
    docs = odd_documents(spark)
    rows = pack(docs).collect()
    places, by_document = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == r.length and r.ids_crc32 == zlib.crc32(
            np.array(r.ids, "<u4").tobytes())
        places[r.sequence_id].append((r.offset, r.length))
        by_document[r.doc_id].append((r.piece, r.start, r.ids))
    for taken in places.values():
        end = 0
        for offset, length in sorted(taken):
            assert offset == end
            end += length
        assert end <= 2048
    tokenizer = Tokenizer.from_file(FILE)
    total = sum(len(ids_of(tokenizer, r.text)) + 1 for r in docs.collect())
    assert sum(r.length for r in rows) == total
    long = sorted(by_document[9])
    assert [start for _, start, _ in long] == [2048 * k for k in range(len(long))]
    text = next(r.text for r in docs.collect() if r.doc_id == 9)
    assert [i for _, _, ids in long for i in ids] == [*ids_of(tokenizer, text), 0]
    assert pack(no_documents(spark)).collect() == []


def test_best_fit_takes_the_fullest_and_closes_the_fullest():
    opened = OpenSequences(size=10, most_open=2)
    assert [opened.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    opened = OpenSequences(size=10, most_open=2)
    assert [opened.place(n) for n in (6, 7, 8, 3, 4)] == [(0, 0), (1, 0), (2, 0), (0, 6), (3, 0)]


def test_few_sequences_are_left_unfilled():
    rng = random.Random(1)
    opened, total = OpenSequences(), 0
    for _ in range(20_000):
        length = min(2048, int(rng.lognormvariate(5.5, 1)) + 1)
        total += length
        opened.place(length)
    assert opened.n_made <= 1.01 * total / 2048 + 5


def test_a_tokenizer_with_other_rules_gives_its_own_ids(spark, tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "Big": 1, "big": 2, ".": 3, "...": 4}, "?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.enable_truncation(2)
    tokenizer.save(str(tmp_path / "words.json"))
    docs = spark.createDataFrame([(1, "Big big. big... BIG"), (2, None)], "doc_id int, text string")
    found = {r.doc_id: r.ids for r in pack(docs, str(tmp_path / "words.json"), end_id=9).collect()}
    assert found == {1: [1, 2, 3, 2, 4, 0, 9], 2: [9]}


def test_new_latin_words_are_merged_without_the_tokenizer():
    fast, text = load_tokenizer(FILE), "Neverheardof wordsé Élan straße ÀÉÎ x thestththe"
    expected, fast.tokenizer = ids_of(fast.tokenizer, text), None
    assert np.frombuffer(fast.encode([text])[0], "<u4").tolist() == expected
