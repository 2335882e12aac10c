"""Token counts of texts under a byte-level BPE vocabulary, without producing token ids.

A piece's count is its bytes minus the merges that its heap performs.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.bpe import SYMBOLS, PieceSplitter, merge_pairs


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenCounter:
    """Counts tokens as the vocabulary file's own library does with its defaults."""

    def __init__(self, vocabulary: str):
        with open(vocabulary, encoding="utf-8") as f:
            spec = json.load(f)
        symbol = byte_alphabet()
        pairs = {}
        for new, merge in enumerate(spec["model"]["merges"], start=256):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            pairs[symbol[a] * SYMBOLS + symbol[b]] = symbol[a + b] = new
        self.count = PieceSplitter(lambda piece: len(merge_pairs(list(piece.encode()), pairs)), sum)
        added = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(sorted(added, key=len, reverse=True))) if added else None

    def __call__(self, text: str) -> int:
        found = self.special.findall(text) if self.special else ()
        parts = self.special.split(text) if found else (text,)
        return len(found) + sum(map(self.count, parts))


@lru_cache(maxsize=2)
def token_counter(vocabulary: str) -> TokenCounter:
    return TokenCounter(vocabulary)


def count_tokens(docs: DataFrame, limit: int = 1024, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every whole text: (doc_id, n_bytes, n_tokens, over_limit), one row per input row.

    ``vocabulary`` is a byte-level BPE file readable on every executor and
    defaults to ``byte_bpe_50k.json`` in the folder that the environment
    variable TOKENIZER_DIR names there.  A null or empty text has 0 bytes and 0
    tokens; a null ``doc_id`` stays null; repeated rows are counted each; other
    columns are ignored; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        for b in batches:
            texts = b.column(1)
            n = [count(t.as_py() or "") for t in texts]
            size = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([b.column(0), size, pa.array(n, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
