"""Byte-level BPE encoding of whole texts, and decoding back to bytes.

A text longer than a chunk is cut into overlapping chunks that separate tasks
split into pieces.  A chunk's first pieces may be wrong, as its cut may lie
inside a piece; from the first boundary that it shares with the chunk before,
both agree, and there the two are stitched.  The pieces between two stitches
are then encoded, again by separate tasks, and the ids are joined in order.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.bpe import SPLIT_PATTERN, SYMBOLS, PieceSplitter, merge_pairs

CHUNK = 32_768
OVERLAP = 2_048


class ByteEncoder:
    """Encodes and decodes with a file of ranks: one base64 token and its rank on each line."""

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as f:
            self.ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in f if line.strip())}
        self.tokens = {r: t for t, r in self.ranks.items()}
        # Every way to put a token together from two others.
        self.pairs = {self.ranks[t[:i]] * SYMBOLS + self.ranks[t[i:]]: r for t, r in self.ranks.items()
                      for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks}
        self.encode = PieceSplitter(self.encode_piece, b"".join)
        self.pattern = regex.compile(SPLIT_PATTERN)

    def encode_piece(self, piece: str) -> bytes:
        """The piece's ids as little-endian 32-bit integers."""
        raw = piece.encode()
        whole = self.ranks.get(raw)
        ids = merge_pairs([self.ranks[raw[i:i + 1]] for i in range(len(raw))], self.pairs) if whole is None else [whole]
        return array("I", ids).tobytes()

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def boundaries(self, text: str) -> list[int]:
        return [m.start() for m in self.pattern.finditer(text)]


@lru_cache(maxsize=2)
def byte_encoder(ranks_file: str) -> ByteEncoder:
    return ByteEncoder(ranks_file)


def stitches(starts: list[int], bounds: list[list[int]], reach: list[int]) -> list[int]:
    """Where to cut a text so that its parts, split alone, give the pieces of the whole.

    ``bounds[k]`` holds chunk k's piece boundaries as positions in the text and
    ``reach[k]`` where the chunk ends.  A boundary close to the end of a chunk
    is not trusted, as text beyond it may have moved it.  Where two chunks share
    none, as inside one piece longer than the overlap, nothing settles what
    follows, and the rest of the text stays one part.
    """
    cuts, settled = [0], bounds[0]
    for k in range(1, len(starts)):
        # The last two boundaries before a chunk's end can change with what follows them.
        known = set(settled[:-2]) if reach[k - 1] < reach[-1] else set(settled)
        shared = next((b for b in bounds[k] if b > cuts[-1] and b > starts[k] and b in known), None)
        if shared is None:
            break
        cuts.append(shared)
        settled = bounds[k]
    return cuts


def encode_texts(docs: DataFrame, ranks_file: str | None = None, chunk: int = CHUNK,
                 overlap: int = OVERLAP) -> DataFrame:
    """Token ids of every whole text: (doc_id, ids, decoded), one row per input row.

    ``ids`` are little-endian unsigned 32-bit integers and ``decoded`` the bytes
    that they stand for.  ``ranks_file`` must be readable on every executor and
    defaults to ``byte_bpe_multi_50k.tiktoken`` in the folder that the
    environment variable TOKENIZER_DIR names there.  Strings that look like
    special tokens are ordinary text.  A null or empty text gives no ids; a null
    ``doc_id`` stays null; repeated rows are encoded each; other columns are
    ignored; an empty table gives an empty result.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def encoder() -> ByteEncoder:
        return byte_encoder(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder()
        for b in batches:
            for i in range(0, len(b), 1024):
                part = b.slice(i, 1024)
                ids = [enc.encode(t.as_py() or "") for t in part.column(part.num_columns - 1)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(ids, pa.binary()), pa.array(map(enc.decode, ids), pa.binary())],
                    [*part.schema.names[:-1], "ids", "decoded"])
        enc.encode.forget()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder()
        for b in batches:
            bounds = [[s + at for at in enc.boundaries(t)] for s, t in
                      zip(b.column("start").to_pylist(), b.column("part").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(bounds, pa.list_(pa.int32()))],
                                             [*b.schema.names, "bounds"])

    def stitch(chunks: pa.Table) -> pa.Table:
        rows = sorted(chunks.to_pylist(), key=lambda r: r["start"])
        starts = [r["start"] for r in rows]
        cuts = stitches(starts, [r["bounds"] for r in rows], [r["start"] + len(r["part"]) for r in rows])
        text = "".join(r["part"][:chunk] for r in rows)
        parts = [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]
        return pa.table({"row": [rows[0]["row"]] * len(cuts), "doc_id": pa.array([rows[0]["doc_id"]] * len(cuts),
                                                                              chunks.schema.field("doc_id").type),
                         "start": pa.array(cuts, pa.int32()), "part": parts})

    texts = docs.select("doc_id", "text")
    is_long = F.coalesce(F.length("text"), F.lit(0)) > chunk
    short = texts.filter(~is_long).mapInArrow(encode, f"doc_id {id_type}, ids binary, decoded binary")
    chunks = texts.filter(is_long).withColumn("row", F.monotonically_increasing_id()).select(
        "row", "doc_id", "text", F.explode(F.sequence(F.lit(0), F.length("text") - 1, F.lit(chunk))).alias("start")
    ).select("row", "doc_id", "start", F.expr(f"substring(text, start + 1, {chunk + overlap})").alias("part"))
    row_type = f"row long, doc_id {id_type}, start int"
    pieces = chunks.repartition("row", "start").mapInArrow(split, f"{row_type}, part string, bounds array<int>")
    parts = pieces.groupBy("row").applyInArrow(stitch, f"{row_type}, part string").repartition("row", "start")
    joined = parts.mapInArrow(encode, f"{row_type}, ids binary, decoded binary").groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(F.struct("start", "ids", "decoded"))).alias("p"))
    join = lambda c: F.aggregate(f"p.{c}", F.lit(b""), lambda a, x: F.concat(a, x))
    return short.unionByName(joined.select("doc_id", join("ids").alias("ids"), join("decoded").alias("decoded")))
