"""Packing tokenised examples into sequences of one length, under several limits at once.

An example takes tokens, one segment, and tokens that bear loss; a sequence has
room for so much of each.  The next example is the one whose needs point most in
the direction of the room left, by their dot product, each measured as a share
of its limit.  When no waiting example fits whole, the best one is cut.

Every task packs its own examples, with a bounded number waiting, so nothing is
shuffled and a lost task is packed again in the same way.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.token_counts import byte_alphabet

#: Examples and tokens that may wait in a task before one is placed.
WAITING = 256
WAITING_TOKENS = 1 << 21


#: Characters that the normalisation of a vocabulary leaves as they are but for their case, whatever stands beside them;
#: anything else, and what may be a special token, is left to the library.
UNCOMMON = re.compile("[^\\n -~\u00A1-\u024F\u0400-\u045F\u2010-\u2027\u20AC]|<\\|")


class PieceIds(dict):
    """The ids of pieces of text, found on first use; emptied when it holds ``room`` characters."""

    def __init__(self, find: Callable[[str], list[int]], room: int = 1 << 23):
        super().__init__()
        self.find, self.room, self.held = find, room, 0

    def __missing__(self, piece: str) -> bytes:
        if self.held > self.room:
            self.clear()
            self.held = 0
        self.held += len(piece)
        ids = self[piece] = array("I", self.find(piece)).tobytes()
        return ids


class WordEncoder:
    """Token ids of texts under a lower-case byte-level vocabulary that drops white space, as its library gives them.

    The library normalises and splits a text again each time it meets a word.
    Here texts of common characters are split at once, and its model is asked
    for each new piece only.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            pattern = json.load(f)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        model, shown = library.model, {b: c for c, b in byte_alphabet().items()}
        self.split = regex.compile(pattern).findall
        self.pieces = PieceIds(lambda p: [t.id for t in model.tokenize(p.encode().decode("latin-1").translate(shown))])
        self.others = PieceIds(lambda p: library.encode(p, add_special_tokens=False).ids)

    def parts(self, text: str) -> Iterator[bytes]:
        """The ids of a text, in turn those of common characters and those of a word with others."""
        at = 0
        while found := UNCOMMON.search(text, at):
            start = max(text.rfind(" ", at, found.start()) + 1, text.rfind("\n", at, found.start()) + 1, at)
            end = min(e if e >= 0 else len(text) for e in (text.find(" ", found.end()), text.find("\n", found.end())))
            yield self.common(text[at:start])
            yield self.others[text[start:end]]
            at = end
        yield self.common(text[at:])

    def common(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text.lower())))

    def __call__(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        return b"".join(self.parts(text or ""))


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


class Packer:
    """Places examples into sequences; finished pieces are taken from ``pieces``.

    A piece is (example, start, end, sequence, offset).  Only the part of an
    example from its ``free`` first tokens on bears loss.
    """

    def __init__(self, tokens: int, segments: int, loss: int):
        self.limits = np.array([tokens, segments, loss], float)
        self.room = self.limits.copy()
        self.needs = np.empty((0, 3))
        self.waiting: list[tuple[object, int, int, int]] = []
        self.open: list[tuple[object, int, int]] = []
        self.pieces: list[tuple[object, int, int, int, int]] = []
        self.sequence = 0

    def add(self, examples: list[tuple[object, int, int, int]]) -> None:
        """Let examples wait: (example, start, end, free)."""
        self.waiting += examples
        needs = np.array([self.need(*e[1:]) for e in examples], float).reshape(-1, 3)
        self.needs = np.concatenate((self.needs, needs))

    @staticmethod
    def need(start: int, end: int, free: int) -> tuple[int, int, int]:
        return end - start, 1, end - max(start, min(free, end))

    def place(self) -> None:
        """Put the best waiting example, or a part of it, into the open sequence."""
        fit = self.needs @ (self.room / self.limits**2)
        whole = (self.needs <= self.room).all(1)
        best = int(np.argmax(np.where(whole, fit, -1) if whole.any() else fit))
        example, start, end, free = self.waiting[best]
        last = len(self.waiting) - 1
        cut = end
        if not whole[best]:
            # Tokens before ``free`` cost no loss, so a part may be longer than the loss that is left.
            cut = min(end, start + int(self.room[0]), max(start, min(free, end)) + int(self.room[2]))
        if cut > start:
            self.open.append((example, start, cut))
            self.room -= self.need(start, cut, free)
        if cut == end:
            self.waiting[best], self.needs[best] = self.waiting[last], self.needs[last]
            self.waiting.pop()
            self.needs = self.needs[:last]
        else:
            self.waiting[best], self.needs[best] = (example, cut, end, free), self.need(cut, end, free)
        if cut == start or self.room[0] < 1 or self.room[1] < 1:
            self.close()

    def close(self) -> None:
        """End the open sequence; one that is not full is cut into lengths that are powers of two."""
        total = sum(end - start for _, start, end in self.open)
        left, offset = 0, 0
        for example, start, end in self.open:
            while start < end:
                if not left:
                    left = int(self.limits[0]) if total == self.limits[0] else 1 << (total.bit_length() - 1)
                    total -= left
                    offset = 0
                    self.sequence += 1
                step = min(left, end - start)
                self.pieces.append((example, start, start + step, self.sequence - 1, offset))
                start, left, offset = start + step, left - step, offset + step
        self.open, self.room = [], self.limits.copy()


def pack_texts(docs: DataFrame, prompt: str | None = None, tokens: int = 2048, segments: int = 64, loss: int | None = None,
               end: int = 1, vocabulary: str | None = None) -> DataFrame:
    """Whole texts as pieces of sequences of at most ``tokens`` ids, ready for training.

    Each example is its ``prompt`` (a column of instructions, if named), its
    ``text`` and the id ``end``.  A sequence holds at most ``segments`` pieces
    and, if ``loss`` is given, so many ids of texts and ends, which are what
    training learns from.  Returns (doc_id, start, ids, doc_tokens, sequence_id,
    offset): a piece's ids as little-endian unsigned 32-bit integers, where it
    starts in its example and in its sequence, and the example's length.
    Sequences are full or have a power of two as length, so none needs padding.

    ``vocabulary`` is a file for the tokenizers library that is readable on
    every executor and holds a lower-case byte-level BPE that drops white space,
    as ``word_bpe_49k.json`` does, which is the default in the folder that TOKENIZER_DIR names there.  A null
    or empty text has its end only; repeated rows are packed each; a null
    ``doc_id`` stays null; an empty table gives an empty result.
    """
    names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
    loss = tokens if loss is None else loss

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        packer = Packer(tokens, segments, loss)
        first = TaskContext.get().partitionId() << 33
        closing = np.array([end], "<u4").tobytes()
        id_type = None

        def finished() -> pa.RecordBatch:
            done, packer.pieces = packer.pieces, []
            columns = zip(*((doc, a, ids[4 * a:4 * b], len(ids) // 4, first + s, o) for (doc, ids), a, b, s, o in done), strict=True)
            types = [id_type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for b in batches:
            id_type = b.schema.field(0).type
            for i in range(0, len(b), WAITING):
                part = b.slice(i, WAITING)
                prompts, texts = (map(encode, c.to_pylist()) for c in part.columns[1:])
                packer.add([((doc, p + t + closing), 0, len(p + t) // 4 + 1, len(p) // 4)
                            for doc, p, t in zip(part.column(0).to_pylist(), prompts, texts, strict=True)])
                while len(packer.waiting) > WAITING or packer.needs[:, 0].sum() > WAITING_TOKENS:
                    packer.place()
                if packer.pieces:
                    yield finished()
        while packer.waiting:
            packer.place()
        packer.close()
        if packer.pieces:
            yield finished()

    asked = F.col(prompt) if prompt else F.lit(None)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", asked.cast("string").alias("prompt"), "text").mapInArrow(
        run, f"doc_id {id_type}, start long, ids binary, doc_tokens long, sequence_id long, offset long")
