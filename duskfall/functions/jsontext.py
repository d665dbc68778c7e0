"""Strict JSON decoding, canonical JSON text and event-payload compaction.

Strict means: UTF-8 (one leading BOM allowed), exactly one JSON value with
optional surrounding white space, no duplicate object keys at any depth, and
no ``NaN`` / ``Infinity`` literals. Spark's ``parse_json`` already rejects
duplicate keys and non-finite literals but accepts trailing text, so the text
is parsed as the first element of ``[<text>,"<nonce>"]`` and accepted only
when that array has exactly two elements ending with the nonce (a hash of the
text, which the text cannot contain).

Canonical JSON is Spark's variant rendering: keys sorted at every depth, no
white space, array order and non-ASCII text kept.

Compaction removes named audit and instruction keys at any depth and turns
``error`` into a boolean ``has_error``. The JVM handles every payload whose
removable keys sit at the top level of an object; payloads with such keys
nested deeper are compacted by a small Arrow-batched Python helper.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Keys removed from event payloads at any depth (audit text and rule prose).
AUDIT_TEXT_KEYS = (
    "raw_prompt", "raw_completion", "reasoning", "action_json_schema", "rule_of_role",
    "discussion_rule", "voting_protocol_rule", "day_discussion_protocol_rule",
    "night_werewolf_discussion_protocol_rule", "day_voting_protocol_rule",
    "night_werewolf_voting_protocol_rule",
)
ERROR_KEY = "error"
ERROR_FLAG = "has_error"

_REMOVED = "|".join((*AUDIT_TEXT_KEYS, ERROR_KEY))
# A removable key anywhere in canonical JSON text (may also hit inside a string: then
# the payload just takes the exact slow path).
REMOVABLE_KEY_IN_TEXT = '"(' + _REMOVED + ')":'

# Ship this module's helpers to Python workers by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DECODE_OK = "ok"
DECODE_PROBLEMS = ("not_utf8", "malformed", "duplicate_key", "non_finite")

# Options of the parser for long strings: it must be as strict as the usual one in all else.
_LONG_STRINGS = ("'singleVariantColumn', 'v', 'maxStringLen', '2147483647', "
                 "'allowNonNumericNumbers', 'false', 'allowSingleQuotes', 'false'")

INTEGER_VARIANT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


# --- strict decoding ---------------------------------------------------------

def has_bom(content: Column) -> Column:
    """True when the bytes start with the UTF-8 byte-order mark EF BB BF."""
    return F.substring(content, 1, 3) == F.unhex(F.lit("EFBBBF"))


def without_bom(content: Column) -> Column:
    """The bytes with one leading byte-order mark removed."""
    return F.when(has_bom(content), F.substring(content, 4, 2_147_483_647)).otherwise(content)


def wrapped_parse_sql(text: str, nonce: str) -> str:
    """SQL parsing ``[<text>,"<nonce>"]``; feed the result to ``unwrap_sql``.

    What the usual parser rejects is tried once more by the one that takes strings of any length.
    """
    wrapped = f"concat('[', {text}, ',\"', {nonce}, '\"]')"
    return (f"coalesce(try_parse_json({wrapped}), "
            f"from_json({wrapped}, 'v variant', map({_LONG_STRINGS})).v)")


def unwrap_sql(wrapped: str, nonce: str) -> str:
    """SQL for the parsed value when the wrapper held exactly it and the nonce, else null."""
    return (f"(CASE WHEN variant_get({wrapped}, '$[1]', 'string') = {nonce} "
            f"AND variant_get({wrapped}, '$[2]') IS NULL "
            f"THEN variant_get({wrapped}, '$[0]') END)")


class _Problem(ValueError):
    def __init__(self, kind: str):
        super().__init__(kind)
        self.kind = kind


def _reject_repeats(pairs):
    seen = {}
    for key, value in pairs:
        if key in seen:
            raise _Problem("duplicate_key")
        seen[key] = value
    return seen


def _reject_constant(_name):
    raise _Problem("non_finite")


def json_problem(data: bytes) -> str:
    """First problem met reading ``data`` as strict UTF-8 JSON, or 'ok'."""
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8"
    try:
        json.loads(text, object_pairs_hook=_reject_repeats, parse_constant=_reject_constant,
                   parse_int=str, parse_float=str)
    except _Problem as problem:
        return problem.kind
    except (ValueError, RecursionError):
        return "malformed"
    return DECODE_OK


def _classify_series(content: pd.Series) -> pd.Series:
    return content.map(lambda b: None if b is None else json_problem(bytes(b)))


# Marked non-deterministic only so the optimizer keeps the call in its own projection
# instead of inlining it into conditional expressions, where it could not be batched.
classify_json_bytes = pandas_udf(_classify_series, T.StringType()).asNondeterministic()
classify_json_bytes.__doc__ = "Name the problem of each rejected document (nulls pass through)."


# --- compaction ----------------------------------------------------------------

class _Object(dict):
    """A parsed object without removable keys; ``filled`` tells if it had any key before."""

    filled = False


def _without_audit_text(pairs):
    """Build an object from its parsed pairs. Objects inside it are complete by then, so one pass
    of the parser reaches every depth."""
    kept = _Object((key, item) for key, item in pairs if key not in AUDIT_TEXT_KEYS)
    kept.filled = bool(pairs)
    if ERROR_KEY in kept:
        error = kept.pop(ERROR_KEY)
        kept[ERROR_FLAG] = error.filled if isinstance(error, _Object) else bool(error)
    return kept


def compact_json_text(text: str | None) -> str | None:
    """Canonical JSON text without removable keys at any depth; ``error`` becomes the boolean
    ``has_error``."""
    if text is None:
        return None
    return json.dumps(json.loads(text, object_pairs_hook=_without_audit_text),
                      ensure_ascii=False, sort_keys=True, separators=(",", ":"))


def _compact_series(texts: pd.Series) -> pd.Series:
    def one(arr):
        if arr is None:
            return None
        return [compact_json_text(t) for t in arr]
    return texts.map(one)


# Compact each non-null JSON text of each array; nulls stay null. Non-deterministic
# for the same reason as classify_json_bytes.
compact_json_arrays = pandas_udf(_compact_series, T.ArrayType(T.StringType())).asNondeterministic()


def truthy_variant_sql(v: str) -> str:
    """SQL truthiness of a JSON value: null, false, 0, '', [] and {} are false."""
    return (f"(CASE WHEN {v} IS NULL OR is_variant_null({v}) THEN false "
            f"WHEN schema_of_variant({v}) = 'BOOLEAN' THEN variant_get({v}, '$', 'boolean') "
            f"WHEN schema_of_variant({v}) = 'STRING' THEN variant_get({v}, '$', 'string') <> '' "
            f"WHEN schema_of_variant({v}) LIKE 'OBJECT%' OR schema_of_variant({v}) LIKE 'ARRAY%' "
            f"THEN to_json({v}) NOT IN ('{{}}', '[]') "
            f"ELSE coalesce(try_variant_get({v}, '$', 'double') <> 0, true) END)")


def _sql_list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def top_level_compaction_sql(m: str) -> str:
    """Compacted canonical text of an object given as ``map<string,variant>`` ``m``,
    valid when no removable key occurs below the top level."""
    flag = truthy_variant_sql(f"element_at({m}, '{ERROR_KEY}')")
    kept = (f"map_filter({m}, (ck, cv) -> NOT ck IN ({_sql_list(AUDIT_TEXT_KEYS)}) "
            f"AND ck <> '{ERROR_KEY}' "
            f"AND NOT (ck = '{ERROR_FLAG}' AND map_contains_key({m}, '{ERROR_KEY}')))")
    flag_entry = (f"map_filter(map('{ERROR_FLAG}', parse_json(CAST({flag} AS STRING))), "
                  f"(fk, fv) -> map_contains_key({m}, '{ERROR_KEY}'))")
    return f"to_json(to_variant_object(map_concat({kept}, {flag_entry})))"


def nested_removable_sql(m: str) -> str:
    """True when a value kept at the top level of ``m`` still holds a removable key."""
    return (f"exists(map_values(map_filter({m}, (nk, nv) -> NOT nk IN "
            f"({_sql_list((*AUDIT_TEXT_KEYS, ERROR_KEY))}))), "
            f"nv2 -> to_json(nv2) RLIKE '{REMOVABLE_KEY_IN_TEXT}')")


def canonical_json(text: Column) -> Column:
    """Canonical form of a JSON text column: keys sorted at every depth, no white space,
    array order and non-ASCII text kept. Null (or text that is not JSON) gives null."""
    return F.to_json(F.try_parse_json(text))
