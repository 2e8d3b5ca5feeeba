"""Find secrets in whole texts.

One pass of an Aho-Corasick automaton over the text finds the few places where a secret can start. Only there is an
anchored regular expression tried, and formats that carry a checksum are kept only if it holds.

Kinds, in the order that breaks ties between spans with one start:

- `assign`: a name such as `password` or `api_key`, a `:` or `=`, and a value of 8 or more characters
- `access`: a cloud access key, `AKIA` and capitals or digits, 16 or more characters
- `hex`: 32 or more lower-case hexadecimal digits
- `github`, `npm`: registry tokens whose last six characters are the base-62 CRC-32 of the 30 before them

Per kind, matches are the leftmost that do not overlap; those that are too short are dropped afterwards, so they still
use up their characters.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickrank.session import read_table

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "github", "npm")

_PATTERNS = {
    "assign": re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
    ),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
    "github": re.compile(r"gh[pousr]_([A-Za-z0-9]+)"),
    "npm": re.compile(r"npm_([A-Za-z0-9]+)"),
}
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

_SPANS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
)


def token_checksum(body: str) -> str:
    """The six base-62 digits of the CRC-32 of a registry token's random part."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits


def _is_secret(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= 8
    if kind == "access":
        return len(match[0]) >= 16
    if kind == "hex":
        return len(match[0]) >= 32
    return len(match[1]) == 36 and token_checksum(match[1][:30]) == match[1][30:]


def keyword_automaton() -> ahocorasick.Automaton:
    """Every string with which a secret can start: names in any case, fixed prefixes, and four hexadecimal digits."""
    automaton = ahocorasick.Automaton()
    for name in ("password", "passwd", "secret", "token", "apikey", "api_key"):
        for letters in product(*({c, c.upper()} for c in name)):
            automaton.add_word("".join(letters), ("assign", len(name)))
    automaton.add_word("AKIA", ("access", 4))
    for digits in product("0123456789abcdef", repeat=4):
        automaton.add_word("".join(digits), ("hex", 4))
    for letter in "pousr":
        automaton.add_word(f"gh{letter}_", ("github", 4))
    automaton.add_word("npm_", ("npm", 4))
    automaton.make_automaton()
    return automaton


def secret_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret in code points, by start and then kind."""
    searched, found = dict.fromkeys(KINDS, 0), []
    for last, (kind, length) in automaton.iter(text):
        start = last - length + 1
        if start >= searched[kind] and (match := _PATTERNS[kind].match(text, start)):
            searched[kind] = match.end()
            if _is_secret(kind, match):
                found.append((kind, start, match.end()))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and `spans`, an array of (kind, start, end).

    Null and empty texts have no spans, repeated rows each get theirs, and other columns of `docs` are not read. An
    empty table gives an empty result.
    """
    schema = T.StructType([docs.schema[id_column], T.StructField("spans", _SPANS)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = keyword_automaton()
        kind_type = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            spans = [
                [{"kind": k, "start": s, "end": e} for k, s, e in secret_spans(text.as_py() or "", automaton)]
                for text in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(kind_type))], names=schema.names)

    return docs.select(id_column, text_column).mapInArrow(scan, schema)


def _span_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the three base kinds, and all spans as text."""

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    base, counts = of(*BASE_KINDS), [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id", *counts, F.sha2(_span_text(base), 256).alias("base_sha256"), _span_text(F.col("spans")).alias("spans")
    )
