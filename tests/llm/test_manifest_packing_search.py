"""The dataset manifest, packing and search against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import heapq
import math
import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import search
from skyledger.llm.manifest import prove_rows
from skyledger.llm.packing import Packer, WordEncoder, pack_texts
from skyledger.llm.search import search_items

ROWS = "doc_id long, text string, source string, lang string, n_chars long, node string, at long, tree string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def root_of(nodes, paths):
    """The root over ``nodes``, noting for each leaf in ``paths`` the siblings on its way up."""
    place = list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(place):
            run = nodes[at - at % 3:at - at % 3 + 3]
            paths[leaf].append((run[:at % 3], run[at % 3 + 1:]))
            place[leaf] = at // 3
        nodes = [h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


@pytest.mark.parametrize("levels", [1, 2])
def test_every_row_is_proven_whatever_the_block_size(spark, levels):
    pick = random.Random(levels)
    text = lambda: pick.choice([None, "", "é\nb", "plain", "\n" * pick.randint(1, 9), "x" * 3_000])
    sizes = {None: 4, "": 1, "web": 100, "é": 9, "z": 27, "a": 28}
    rows = [(source, text(), pick.choice(["de", None]), pick.choice([None, 5])) for source, n in sizes.items() for _ in range(n)]
    ids = pick.sample(range(-50, 900), len(rows))
    docs = spark.createDataFrame([(i, t, s, lang, n, "k", 7, "k") for i, (s, t, lang, n) in zip(ids, rows)], ROWS).repartition(5)

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda i, s, t, lang, n: h(*map(field, (i, s, lang, n, t)))
    by_source, paths = defaultdict(list), {}
    for i, (s, t, lang, n) in sorted(zip(ids, rows), key=lambda r: r[0]):
        by_source[s].append((i, leaf(i, s, t, lang, n), leaf(i, s, t and t.replace("\n", ""), lang, n)))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    subroots = []
    for s in order:
        paths[s] = [[] for _ in by_source[s]]
        subroots.append(root_of([leaf for _, leaf, _ in by_source[s]], paths[s]))
    above = [[] for _ in order]
    root = root_of(subroots, above)

    found = {r.doc_id: r for r in prove_rows(docs, {"text": F.replace("text", F.lit("\n"), F.lit(""))}, levels=levels).collect()}
    assert len(found) == len(rows)
    for at, s in enumerate(order):
        for (i, own, changed), path in zip(by_source[s], paths[s]):
            r, folded = found[i], changed
            for left, right in path + above[at]:
                folded = h(*left, folded, *right)
            assert (r.leaf, r.subroot, r.root, r.folded_root) == (own, subroots[at], root, folded)
            assert [(p.left, p.right) for p in r.proof] == [("".join(a), "".join(b)) for a, b in path + above[at]]
            assert r.verified == (own == changed) == (r.copies is None)


def test_equal_rows_missing_ids_and_empty_tables_have_proofs(spark):
    rows = [(None, "a", "s", "de", 1, "", 0, "")] * 5 + [(1, "a", None, None, None, "", 0, "")]
    docs = spark.createDataFrame(rows, ROWS)
    assert [r.verified for r in prove_rows(docs).collect()] == [True] * 6
    assert prove_rows(docs.limit(1)).select("leaf", "root").distinct().count() == 1
    assert prove_rows(docs.limit(0)).collect() == []


TEXTS = [None, "", "One two  three\nfour", "IT'S 12³ o'clock<|endoftext|>Σας Σ", "é é\tǅ x\x1cy　z", "漢字 " * 300, "w" * 2_000]


def pieces_of(packed, docs):
    examples, sequences = defaultdict(list), defaultdict(list)
    for r in packed.collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        examples[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.start, len(ids), r.doc_id))
    for parts in examples.values():
        at = 0
        for start, ids, n in sorted(parts):
            assert start == at
            at += len(ids)
        assert at == n
    for parts in sequences.values():
        at = 0
        for offset, _, n, _ in sorted(parts):
            assert offset == at
            at += n
    assert examples.keys() == set(range(docs))
    return {d: [i for _, ids, _ in sorted(p) for i in ids] for d, p in examples.items()}, sequences


def test_packed_pieces_hold_every_id_once_and_need_no_padding(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pick = random.Random(5)
    texts = TEXTS + [" ".join(pick.choices(["the", "Straße", "don't", "x1", "\n", ""], k=pick.randint(0, 200))) for _ in range(700)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    ids, sequences = pieces_of(pack_texts(docs, tokens=256, segments=8), len(texts))
    for i, text in enumerate(texts):
        assert ids[i] == library.encode(text or "", add_special_tokens=False).ids + [1]
    lengths = [sum(n for _, _, n, _ in parts) for parts in sequences.values()]
    assert all(n & (n - 1) == 0 and n <= 256 for n in lengths)
    assert lengths.count(256) >= 0.9 * len(lengths)
    assert max(map(len, sequences.values())) <= 8


def test_ids_are_those_of_the_library_for_any_mix_of_characters():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, encode, pick = Tokenizer.from_file(path), WordEncoder(path), random.Random(6)
    characters = [chr(c) for first, last in ((9, 590), (0x3A0, 0x460), (0x2010, 0x2028)) for c in range(first, last)]
    for _ in range(2_000):
        text = "".join(pick.choices(characters + ["e\u0301", " ", "'s", "漢", "<|endoftext|>"], k=30))
        assert np.frombuffer(encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_instructions_bear_no_loss(spark):
    rows = [(i, "ask this now " * (i % 40), "answer " * (i % 90)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, prompt string, text string").repartition(2)
    _, sequences = pieces_of(pack_texts(docs, "prompt", tokens=128, segments=10, loss=64), len(rows))
    free = [3 * (i % 40) for i in range(400)]
    for parts in sequences.values():
        assert sum(start + n - max(start, min(free[d], start + n)) for _, start, n, d in parts) <= 64
    assert pack_texts(docs.limit(0)).collect() == []


def test_the_example_that_suits_the_room_left_comes_next():
    packer = Packer(100, 4, 50)
    packer.add([("long answer", 0, 50, 0), ("long question", 0, 50, 50), ("short", 0, 5, 0)])
    packer.place()
    assert packer.open[0][0] == "long answer"
    packer.place()
    assert packer.pieces[1][0] == "long question"


def best_documents(docs, items, k):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "".join(
        c.lower() if "A" <= c <= "Z" else c for c in t or ""))
    terms = {d: Counter(split(t)) for d, t in docs}
    lengths = {d: sum(c.values()) for d, c in terms.items()}
    n_docs, n_terms = sum(n > 0 for n in lengths.values()), sum(lengths.values())
    holders = Counter(t for c in terms.values() for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
    for item, text in items:
        scores = []
        for d, own in terms.items():
            m = 25 + 75 * lengths[d] * n_docs // n_terms if n_terms else 1
            scores.append((-sum(weight(t) * (10**9 * own[t] // (1000 * own[t] + 8 * m)) for t in split(text)), d))
        for rank, (score, d) in enumerate(heapq.nsmallest(k, [s for s in scores if s[0] < 0]), start=1):
            yield item, rank, d, -score


@pytest.mark.parametrize("words,items_at_once", [(12, 10_000), (150, 7)])
def test_search_finds_the_best_documents(spark, monkeypatch, words, items_at_once):
    monkeypatch.setattr(search, "ITEMS", items_at_once)
    pick = random.Random(words)
    common = [f"w{int(pick.paretovariate(0.6))}" for _ in range(400)] + ["É", "é", "Straße", "A", "a", "x_y", "1.5", "漢"]
    text = lambda most: pick.choice([" ", ", ", "\n"]).join(pick.choices(common, k=pick.randint(0, most)))
    docs = [(i, text(60)) for i in range(600)] + [(600, None), (601, "w1"), (602, "w1"), (603, "W1 " * 500)]
    items = [(i, text(words)) for i in range(25)] + [(25, None), (26, "?"), (27, "unknownword"), (28, "w1 W1 w2"), (29, "w1")]
    found = search_items(spark.createDataFrame(docs, "doc_id long, text string").repartition(4),
                         spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == list(best_documents(docs, items, 10))


def test_search_without_documents_or_items_gives_nothing(spark):
    docs = spark.createDataFrame([(1, "a"), (None, "a"), (1, "a")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert search_items(docs, items.limit(0)).collect() == search_items(docs.limit(0), items).collect() == []
    other = spark.createDataFrame([(2, "b"), (3, "b c")], "doc_id long, text string")
    found = search_items(docs.unionByName(other), items.limit(1)).collect()
    assert [(r["rank"], r.doc_id) for r in found] == [(1, 1), (2, 1), (3, None)]
