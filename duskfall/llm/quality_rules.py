"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps what was measured and one bit per
failed rule, so a new policy (a set of rules that reject) or an ablation needs no text again:
policies are masks over the bits, and ablations are counts of masked bits.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duskfall.llm.words import Words, portions

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_upper")
SYMBOLS = b"#*$%&|<>"

# Rules in bit order, as SQL conditions over the measurements: true means that a document fails.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_lines >= 4 AND 100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "shouting": "100 * n_upper > 60 * word_chars",
}
# Versions of the policy: the rules by which each rejects a document.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "2": tuple(RULES),
}

_is_symbol = np.isin(np.arange(256), list(SYMBOLS))
_is_upper = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_starts_character = (np.arange(256) & 0xC0) != 0x80


def _repeated_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def _repeated_window_words(words: Words, size: int = 3) -> np.ndarray:
    """Words of each text that lie in a window of ``size`` words met twice or more in it."""
    windows, inside = words.shingles(size)
    at = np.flatnonzero(inside)
    text = np.repeat(np.arange(len(words.begin)), words.counts)[at]
    order = np.lexsort((windows[at], text))
    same = ((windows[at][order][1:] == windows[at][order][:-1])
            & (text[order][1:] == text[order][:-1]))
    again = np.zeros(len(at), dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = np.zeros(len(windows) + size, dtype=bool)
    for k in range(size):
        covered[at[again] + k] = True
    total = np.concatenate(([0], np.cumsum(covered)))
    return total[words.first[1:]] - total[words.first[:-1]]


def measure(texts: pa.Array) -> pa.Array:
    columns = {name: [] for name in MEASURES}
    for part in portions(texts):
        words = Words(part)
        lines = np.array([_repeated_lines(text) for text in part], dtype=np.int64).reshape(-1, 2)
        columns["n_words"].append(words.counts)
        columns["word_chars"].append(
            words.per_text(_starts_character[words.data] & ~words.space))
        columns["n_symbols"].append(words.per_text(_is_symbol[words.data]))
        columns["n_upper"].append(words.per_text(_is_upper[words.data]))
        columns["n_lines"].append(lines[:, 0])
        columns["n_dup_lines"].append(lines[:, 1])
        columns["n_repeat_words"].append(_repeated_window_words(words))
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate([np.zeros(0, np.int64), *columns[name]]), pa.int64())
         for name in MEASURES], names=list(MEASURES))


def measurements(text: Column) -> Column:
    """A struct of all ``MEASURES`` of a text; a null text counts as empty."""
    kind = "struct<" + ", ".join(f"{name}: bigint" for name in MEASURES) + ">"
    return F.arrow_udf(measure, kind)(text)


def mask(rules) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(name) for name in rules)


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the measurements and ``failed_rules``, whose bit k is set
    if rule k of ``RULES`` fails. Only the id and the text are read, so other columns may have
    any names. Empty and null texts have no words and fail ``few_words``; repeated rows give
    repeated rows."""
    measured = docs.select(F.col(id_col), measurements(F.col(text_col)).alias("__measured"))
    flat = measured.select(id_col, "__measured.*")
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)).cast("bigint")
            for k, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return flat.withColumn("failed_rules", failed)


def rejected(failed_rules: Column, policy: str) -> Column:
    """Whether a version of the policy rejects a document with these failure bits."""
    return failed_rules.bitwiseAND(F.lit(mask(POLICIES[policy]))) != 0


def keep_good(docs: DataFrame, policy: str = "2", text_col: str = "text") -> DataFrame:
    """The documents that the policy keeps, with their columns as they were."""
    row = docs.select(F.struct("*").alias("row"), measurements(F.col(text_col)).alias("measured"))
    fails = F.lit(False)
    for name in POLICIES[policy]:
        fails = fails | F.expr(_on("measured", RULES[name]))
    return row.where(~fails).select("row.*")


def _on(struct: str, rule: str) -> str:
    for name in MEASURES:
        rule = rule.replace(name, f"{struct}.{name}")
    return rule


def ablations(rows: DataFrame, policies: Mapping[str, tuple[str, ...]] = POLICIES) -> DataFrame:
    """What each rule of each policy does to a ledger: ``n_failed`` documents fail it, and
    ``n_only`` of them would be kept without it. An empty ledger gives zeros."""
    counts = []
    for version, rules in policies.items():
        used = F.col("failed_rules").bitwiseAND(F.lit(mask(rules)))
        for name in rules:
            counts.append(F.struct(
                F.lit(version).alias("policy"), F.lit(name).alias("rule"),
                F.count(F.when(used.bitwiseAND(F.lit(mask([name]))) != 0, 1)).alias("n_failed"),
                F.count(F.when(used == mask([name]), 1)).alias("n_only")))
    return rows.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
