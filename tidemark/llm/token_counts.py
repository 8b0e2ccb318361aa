"""Token counts with a cache keyed by content.

Counts are stored under a digest of the text and one of the tokenizer. A run joins
its texts to the stored counts, encodes each distinct text that has none once, and
appends the new counts. Texts that only moved, or that many documents share, cost a
join instead of an encoding.
"""

from __future__ import annotations

import hashlib
import json
import os
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from tidemark.llm.texts import map_texts
from tidemark.session import work_dir

_CACHE_SCHEMA = "digest binary, n_tokens long, tokenizer string"
_WORDS_KEPT = 1_000_000
# A single space between two other characters always starts a new unit of byte-level BPE.
_UNIT_BREAK = re.compile(r"(?<=\S) (?=\S)")


class TokenCounter:
    """Counts tokens as the tokenizer's own library does.

    Byte-level BPE never merges across a word's leading space, so the library is asked
    once for each distinct word instead of once for each text. Other tokenizers get the
    whole texts.
    """

    def __init__(self, content: bytes, is_json: bool):
        if is_json:
            from tokenizers import Tokenizer

            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
            library, rules = Tokenizer.from_str(content.decode()), json.loads(content)
            library.no_truncation()
            library.no_padding()
            self._encode = lambda texts: [len(e.ids) for e in library.encode_batch_fast(texts, add_special_tokens=False)]
            split = rules.get("pre_tokenizer") or {}
            self._by_word = (
                split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space") and not rules.get("normalizer")
            )
            self._special = [t["content"] for t in rules.get("added_tokens", [])]
            # Tokens that may take surrounding white space or contain it would reach over a word's edge.
            self._by_word &= not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in rules.get("added_tokens", []))
        else:
            import sentencepiece

            library = sentencepiece.SentencePieceProcessor(model_proto=content)
            self._encode = lambda texts: list(map(len, library.encode(texts, num_threads=1)))
            self._by_word = False
        self._known: dict[str, int] = {}

    def __call__(self, texts: list[str | None]) -> list[int]:
        texts = [t or "" for t in texts]
        if not self._by_word:
            return self._encode(texts)
        parts = [_UNIT_BREAK.split(t) for t in texts]
        if len(self._known) > _WORDS_KEPT:
            self._known.clear()
        new = list(set().union(*(p[1:] for p in parts)).difference(self._known))
        self._known.update(zip(new, self._encode([f" {w}" for w in new])))
        firsts = self._encode([p[0] for p in parts])
        return [n + sum(map(self._known.__getitem__, p[1:])) for n, p in zip(firsts, parts)]


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``n_tokens`` to each row; null and empty texts have none.

    ``tokenizer_path`` is a ``.json`` file of tokenizers or a ``.model`` file of
    sentencepiece, read on the driver only. ``cache_path`` is a folder that all
    executors share; it is created on first use. Ids may be null or repeat.
    """
    with open(tokenizer_path, "rb") as f:
        content = f.read()
    version, is_json = hashlib.sha256(content).hexdigest(), tokenizer_path.endswith(".json")
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(content)  # one tokenizer file, a few MB

    def stored() -> DataFrame:
        rows = spark.read.schema(_CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)
        return rows.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))  # parallel runs may store a text twice

    own = "_".join(["digest", *docs.columns])  # longer than any other name
    digest = F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    texts = docs.select(digest.alias("digest"), F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.col(text_col).alias("text"))
    wanted = texts.groupBy("digest").agg(F.min("id").alias("id"))
    try:
        wanted = wanted.join(stored(), "digest", "left_anti")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    # One row stands for each text. Joining on its id too spreads much copied texts over all tasks.
    misses = texts.join(wanted.hint("shuffle_hash"), ["digest", "id"])
    counted = map_texts(misses, [StructField("n_tokens", LongType())], lambda: _columns(TokenCounter(sent.value, is_json)), "text", ["digest"])
    counted = counted.dropDuplicates(["digest"])  # wholly equal rows pass the join together
    counted.withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy("tokenizer").parquet(cache_path)
    counts = stored().withColumnRenamed("digest", own)
    return docs.withColumn(own, digest).drop("n_tokens").join(counts, own, "left").drop(own)


def _columns(counter: TokenCounter):
    return lambda texts: [counter(texts)]


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    Counts are kept in one folder below the shared checkpoint folder, so only texts that no
    earlier run has seen are encoded.
    """
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    # Taken before the counts are joined, so that the texts stay out of that join.
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", n_bytes.alias("n_bytes"))
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(docs, path, work_dir(spark, "token_counts", fresh=False))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
