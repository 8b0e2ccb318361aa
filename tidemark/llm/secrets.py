"""Scan texts for secrets.

An Aho-Corasick automaton finds the keywords that a secret starts with; a regular
expression anchored at each hit then decides, so no expression ever runs over a
whole text. Long hexadecimal strings have no keyword and are found as runs. Token
formats that carry a checksum count only if it is right.
"""

from __future__ import annotations

import re
import string
import zlib

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tidemark.llm.texts import map_texts

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase


def crc_token_is_valid(token: str) -> bool:
    """Whether the last 6 characters are the CRC-32 of the 30 before, in base 62."""
    body, check, number = token[-36:-6], token[-6:], 0
    for c in check:
        number = number * 62 + _BASE62.index(c)
    return number == zlib.crc32(body.encode())


def card_number_is_valid(number: str) -> bool:
    """Luhn's check digit over the digits after the keyword."""
    digits = [int(c) for c in reversed(re.sub(r"\D", "", number))]
    return 13 <= len(digits) <= 19 and sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_HEX = re.compile(r"[0-9a-f]{24,}")
# Kind: keywords, expression anchored at the keyword, test of a match.
KEYED = {
    "assign": (("password", "passwd", "secret", "token", "api_key", "apikey"), _ASSIGN, lambda m: len(m[1]) >= 6),
    "access": (("akia",), re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    "checked_token": (
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        re.compile(r"(?:gh[pousr]|npm)_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
        lambda m: crc_token_is_valid(m[0]),
    ),
    "card": (
        ("card",),
        re.compile(r"card(?: number| no\.?)?[:=]?\x20?(?:\d[ -]?){12,18}\d(?!\d)", re.IGNORECASE | re.ASCII),
        lambda m: card_number_is_valid(m[0]),
    ),
}
KINDS = ("assign", "access", "hex", "checked_token", "card")
BASE_KINDS = KINDS[:3]


def build_automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, (words, _, _) in KEYED.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def scan_text(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret in code points, ordered by start, then kind."""
    spans = [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    folded = text.lower()
    if len(folded) != len(text):  # only this letter grows when lowered, which would shift the places
        folded = text.replace("İ", "I").lower()
    behind = dict.fromkeys(KEYED, 0)
    hits = sorted((end + 1 - size, kind) for end, (kind, size) in automaton.iter(folded))
    for start, kind in hits:
        _, pattern, is_secret = KEYED[kind]
        # What an earlier match of the kind has taken can't start another, even if that match failed its test.
        if start >= behind[kind] and (m := pattern.match(text, start)):
            behind[kind] = m.end()
            if is_secret(m):
                spans.append((m.start(), m.end(), kind))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


SECRET = StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])


def find_secrets(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``secrets``: kind and place of every secret, ends exclusive, in code points.

    Null and empty texts have none; repeated rows get equal results.
    """

    def prepare():
        automaton = build_automaton()
        return lambda texts: [
            [[{"kind": k, "start": a, "end": b} for a, b, k in scan_text(t, automaton)] if t else [] for t in texts]
        ]

    return map_texts(docs, [StructField("secrets", ArrayType(SECRET))], prepare, text_col, keep)


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace every secret by its kind in brackets; texts without secrets, and nulls, stay as they are."""

    def prepare():
        automaton = build_automaton()

        def clean(text: str | None) -> str | None:
            if not text or not (spans := scan_text(text, automaton)):
                return text
            parts, at = [], 0
            for start, end, kind in spans:
                if end > at:  # an overlapping span only extends what is already gone
                    parts += [text[at:start], f"[{kind}]"] if start >= at else []
                    at = end
            return "".join([*parts, text[at:]])

        return lambda texts: [[clean(t) for t in texts]]

    order = docs.columns
    return map_texts(docs, [StructField(text_col, StringType())], prepare, text_col, [c for c in order if c != text_col]).select(order)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, their places and a digest of the three basic kinds."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, keep=["doc_id"])
    of_kind = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(written(of_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )
