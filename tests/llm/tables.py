"""Small tables for the tests; all texts are made up."""

import random

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, bits int"


def sentence(seed, size):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(size))


def odd_documents(spark):
    """Nulls, empty and very long texts, ties, repeated rows and clashing column names."""
    base = sentence(1, 120)
    near = base.replace(" ", "  ", 3).upper() + " tail"
    texts = [base, near, base, None, "", " \n\t ", "one", "ONE", "one two", sentence(2, 60_000),
             sentence(3, 80), "naïve café x " * 30, "same line here\n" * 40, "# $ % " * 60]
    rows = [(i, text, "en", f"s{i % 3}", None, "r", 1) for i, text in enumerate(texts)]
    rows += [rows[0], rows[0], (None, sentence(4, 70), None, None, None, None, None),
             (0, sentence(5, 70), None, None, None, None, None), (None,) * 7]
    return spark.createDataFrame(rows, DOCS)


def no_documents(spark):
    return spark.createDataFrame([], DOCS)
