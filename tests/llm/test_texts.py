"""Text operators against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import base64
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm import repeats, similar, sketches
from skyledger.llm.blocks import BATCH_ROWS, short_batches
from skyledger.llm.encoding import byte_encoder, encode_texts, stitches
from skyledger.llm.leaks import drop_leaks, find_leaks
from skyledger.llm.quality import judge_documents, keep_good, statistics
from skyledger.llm.scoring import score_texts
from skyledger.llm.secrets import KINDS, MASK, find_secrets, mask_secrets
from skyledger.llm.token_counts import count_tokens

SCHEMA = "doc_id long, text string, key string, row long"
ODD = [None, "", " \n ", "one", "x" * 3_000, "a b c d e f"]


def table(spark, texts):
    """Documents with two more columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "k", 7) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def words(text):
    return (text or "").encode().lower().split()


def random_texts(seed, parts, count, longest):
    pick = random.Random(seed)
    return ["".join(pick.choice(parts) for _ in range(pick.randint(0, longest))) for _ in range(count)] + ODD


PIECES = ["a", "the", " ", "  ", "\n", "\t", "'re", "é", "12", "²", "\x1c", "　", "<|endoftext|>", "#$", "漢", "😀", "é"]


def test_token_counts_match_the_vocabularys_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = random_texts(1, PIECES, 500, 12)
    for r in count_tokens(table(spark, texts), limit=5).collect():
        text = texts[r.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 5)


def test_encoding_matches_the_ranks_library_also_across_chunks(spark):
    import tiktoken

    from skyledger.llm.bpe import SPLIT_PATTERN

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = random_texts(2, PIECES, 400, 60)
    found = encode_texts(table(spark, texts), chunk=40, overlap=20).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r.doc_id] or ""
        assert memoryview(bytes(r.ids)).cast("I").tolist() == library.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


def test_workers_hold_no_pieces_after_their_tasks(spark):
    encode_texts(table(spark, ["some plain words"] * 50)).collect()
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")

    def held(batches):
        for _ in batches:
            encode = byte_encoder(ranks).encode
            yield pa.RecordBatch.from_arrays([pa.array([len(encode.by_word) + len(encode.by_piece)])], ["n"])

    assert {r.n for r in spark.range(0, 8, 1, 8).mapInArrow(held, "n long").collect()} == {0}


def test_a_piece_longer_than_the_overlap_is_not_cut():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoder, text = byte_encoder(path), "ab " + "x" * 50 + " cd ef"
    starts = list(range(0, len(text), 10))
    parts = [text[s:s + 14] for s in starts]
    bounds = [[s + b for b in encoder.boundaries(p)] for s, p in zip(starts, parts, strict=True)]
    cuts = stitches(starts, bounds, [s + len(p) for s, p in zip(starts, parts, strict=True)])
    joined = b"".join(encoder.encode(text[a:b]) for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True))
    assert joined == encoder.encode(text)


def plain_statistics(text):
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, repeated, covered = set(), 0, set()
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    windows = Counter(tuple(found[i:i + 5]) for i in range(len(found) - 4))
    for i in range(len(found) - 4):
        if windows[tuple(found[i:i + 5])] > 1:
            covered |= set(range(i, i + 5))
    return [len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)]


def test_quality_statistics():
    texts = random_texts(3, ["a", "b", "é", " ", "\n", "#", "ab c", "\x0b"], 2_000, 60)
    stats = statistics(pa.array(texts))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for i, text in enumerate(texts):
        assert [int(stats[k][i]) for k in names] == plain_statistics(text)


def test_quality_trees_separate_held_out_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    fold = F.crc32(F.col("doc_id").cast("string")) % 2
    judged = judge_documents(docs, labels.filter(fold == 0)).join(labels.filter(fold == 1), "doc_id")
    right = judged.agg(F.avg(((F.col("score") >= 0) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.97


def test_quality_without_labels_uses_the_limits_alone(spark):
    good = " ".join(f"w{i}" for i in range(30))
    docs = table(spark, [good, "too short", None, "a b c d e " * 9])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.doc_id for r in keep_good(docs, labels).collect()] == [0]
    assert keep_good(docs, labels).columns == docs.columns


def plain_groups(texts):
    sets, holders, parent = {}, defaultdict(list), {}
    for i, t in enumerate(texts):
        w = words(t)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
        parent[i] = i

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, s in sets.items():
        for j, common in Counter(j for g in s for j in holders[g]).items():
            if 100 * common >= 80 * (len(s) + len(sets[j]) - common):
                a, b = sorted((top(i), top(j)))
                parent[b] = a
        for g in s:
            holders[g].append(i)
    return {i: (len(sets[i]), top(i)) for i in sets}


def near_copies(seed):
    pick = random.Random(seed)
    vocabulary, out = [f"w{i}" for i in range(50)], []
    for _ in range(25):
        base = [pick.choice(vocabulary) for _ in range(pick.choice([1, 4, 8, 40, 150]))]
        for _ in range(pick.choice([1, 3, 25])):
            copy = list(base)
            for _ in range(pick.choice([0, 1, 2])):
                copy[pick.randrange(len(copy))] = pick.choice(vocabulary)
            out.append(" ".join(copy))
    return out + ODD + ODD


def test_similar_groups_are_those_of_all_pairs(spark):
    texts = near_copies(4)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.group_similar(table(spark, texts)).collect()}
    assert found == plain_groups(texts)


def test_only_texts_that_may_be_similar_are_compared(spark):
    pick = random.Random(14)
    text = [f"w{i}" for i in range(900)]
    copies = [" ".join(w if pick.random() > share else "other" for w in text) for share in (0, 0.002, 0.005, 0.02, 0.2, 1)]
    prints = similar.fingerprints(table(spark, [*copies, " ".join(text[:800]), " ".join(text[:450])])).collect()
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in map(words, [*copies, " ".join(text[:800]), " ".join(text[:450])])]
    rows = {r.doc_id: r for r in prints}
    pairs = {(rows[i].node, rows[j].node): (sets[i], sets[j]) for i in rows for j in rows if i < j}
    found = similar.likely_pairs(spark.createDataFrame([*pairs], "a long, b long"), spark.createDataFrame(prints))
    found = {tuple(r) for r in found.collect()}
    share = {p: len(a & b) / len(a | b) for p, (a, b) in pairs.items()}
    assert {p for p in pairs if share[p] >= 0.8} <= found
    assert found and not {p for p in found if share[p] < 0.5}


def test_summaries_are_put_together_from_all_tasks(spark):
    size = 3 * sketches.PIECE + 5

    def add(array, batch):
        array += np.bincount(batch.column(0).to_numpy() * 7 % size, minlength=size).astype(array.dtype)

    found = sketches.summarise(spark.range(50_000, numPartitions=7), add, size, "u4", np.add)
    assert (found == np.bincount(np.arange(50_000) * 7 % size, minlength=size)).all()
    assert not sketches.summarise(spark.range(0), add, size, "u4", np.add).any()


def test_near_copies_are_found_with_few_texts_in_a_batch(spark, monkeypatch):
    before, used, plain = spark.conf.get(BATCH_ROWS), [], similar.fingerprints
    monkeypatch.setattr(similar, "fingerprints", lambda docs: used.append(int(spark.conf.get(BATCH_ROWS))) or plain(docs))
    similar.group_similar(table(spark, ["a b c d e f g"] * 3)).collect()
    assert used == [1_000] and spark.conf.get(BATCH_ROWS) == before

    def sizes(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(b)])], ["n"])

    with short_batches(spark, 10):
        assert {r.n for r in spark.range(0, 30, 1, 1).mapInArrow(sizes, "n long").collect()} == {10}


def test_one_document_of_each_group_stays(spark):
    texts = near_copies(5)
    docs = table(spark, texts)
    kept = similar.keep_one_of_each(docs.unionByName(docs.filter("doc_id < 20")))
    assert kept.columns == docs.columns
    wordy = [r.doc_id for r in kept.collect() if words(r.text)]
    groups = plain_groups(texts)
    assert sorted(wordy) == sorted({g for i, (n, g) in groups.items() if n})


def test_repeated_strings_go_wherever_they_occur(spark):
    pick = random.Random(6)
    noise = lambda n: "".join(pick.choice("abcdé ") for _ in range(n))
    blocks = [noise(n) for n in (150, 190, 199, 200, 201, 260, 332, 500)]
    texts = ["".join(pick.choice(blocks) if pick.random() < 0.5 else noise(60) for _ in range(pick.randint(1, 5)))
             for _ in range(150)] + [*ODD, "x" * 199, "y" * 201, texts_twice := noise(300), texts_twice]
    raw = [(t or "").encode() for t in texts]
    size = repeats.LENGTH
    seen = Counter(t[k:k + size] for t in raw for k in range(len(t) - size + 1))
    found = {r.doc_id: r for r in repeats.remove_repeats(table(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, t in enumerate(raw):
        covered = bytearray(len(t))
        for k in range(len(t) - size + 1):
            if seen[t[k:k + size]] > 1:
                covered[k:k + size] = b"\1" * size
        runs = len(re.findall(b"\1+", bytes(covered)))
        kept = bytes(c for c, gone in zip(t, covered, strict=True) if not gone)
        assert (found[i].n_removed, found[i].n_spans, bytes(found[i].kept)) == (len(t) - len(kept), runs, kept)


def test_no_group_grows_with_the_copies_of_a_passage(spark, monkeypatch):
    pick = random.Random(8)
    noise = lambda n: "".join(pick.choices("abcdefgh ", k=n))
    passage = noise(600)
    docs, grouped = table(spark, [noise(100) + passage + noise(100) for _ in range(3_000)]), []
    group_by = type(docs).groupBy
    monkeypatch.setattr(type(docs), "groupBy", lambda df, *by: grouped.append((df, by)) or group_by(df, *by))
    found = repeats.repeated_starts(docs.select(F.xxhash64("text").alias("key"), "text"))
    monkeypatch.undo()
    assert found.select("key").distinct().count() == 3_000
    for df, by in grouped:
        size = sum(F.octet_length(c) for c, kind in df.dtypes if kind == "binary")
        largest, total = df.groupBy(*by).agg(F.sum(size).alias("size")).agg(F.max("size"), F.sum("size")).first()
        assert largest < max(total / 20, 10_000)


def test_repeated_strings_are_sent_as_runs(spark, monkeypatch):
    pick = random.Random(15)
    noise = lambda n: "".join(pick.choices("abcdefgh ", k=n))
    passages = [noise(1_000) for _ in range(100)]
    docs, grouped = table(spark, [pick.choice(passages) + noise(50) for _ in range(400)]), []
    group_by = type(docs).groupBy
    monkeypatch.setattr(type(docs), "groupBy", lambda df, *by: grouped.append(df) or group_by(df, *by))
    found = repeats.repeated_starts(docs.select(F.xxhash64("text").alias("key"), "text"))
    monkeypatch.undo()
    assert found.count() > 390
    sent = next(df for df in grouped if "data" in df.columns or "found" in df.columns)
    size = sum(F.octet_length(c) for c, kind in sent.dtypes if kind == "binary")
    # Three tasks send up to 100 passages each, with 800 starts in every one.
    assert sent.agg(F.sum(size)).first()[0] < 3 * 100 * 800 * 8


def test_every_distance_is_in_the_difference_cover():
    assert {int(a - b) % repeats.PERIOD for a in repeats.COVER for b in repeats.COVER} == set(range(repeats.PERIOD))


def test_model_scores_use_exact_counts_and_beat_them(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    docs = docs.select("doc_id", "text").unionByName(table(spark, ODD).select(F.col("doc_id") - 10, "text").toDF("doc_id", "text"))
    found = score_texts(docs, F.col("doc_id") % 7 == 2, shared=500).collect()
    texts = {r.doc_id: [*words(r.text), b" end"] for r in docs.collect()}
    seen = Counter(w for i, t in texts.items() if math.fmod(i, 7) != 2 for w in t)
    total = sum(seen.values())
    assert len(found) == len(texts)
    for r in found:
        t = texts[r.doc_id]
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in t)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(seen[w] > 0 for w in t), total)
        assert r.base_score == pytest.approx(base)
    held_out = [r for r in found if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def plain_model(texts, trained):
    """The log10 probability of a word after another, from the sizes of all counts, without a filter."""
    count, after = Counter(), defaultdict(Counter)
    for i in trained:
        count.update(texts[i])
        for a, b in zip([b" end", *texts[i]], texts[i]):
            after[a][b] += 1
    total = sum(count.values()) + len(count) + 1
    size = lambda n: n if n < 2 else 1.4 * 2 ** int(math.log2(n))
    mass = {a: sum(map(size, c.values())) for a, c in after.items()}

    def score(a, b):
        alone = (count[b] + 1) / total
        return math.log10((len(after[a]) * alone + size(after[a][b])) / (len(after[a]) + mass[a]) if a in mass else alone)

    return score, count


@pytest.mark.parametrize("filter_bytes", [1 << 8, 1 << 14, 1 << 28])
def test_model_scores_use_all_counts_whatever_fits_the_filter(spark, filter_bytes):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    texts = {r.doc_id: [*words(r.text), b" end"] for r in docs.collect()}
    model, words_seen = plain_model(texts, [i for i in texts if i % 7 != 2])
    want = {i: sum(map(model, [b" end", *t], t)) for i, t in texts.items()}
    for before in [b" end", b"unheard of", *list(words_seen)[:200]]:
        assert sum(10 ** model(before, w) for w in [*words_seen, b"any other"]) == pytest.approx(1)
    found = score_texts(docs, F.col("doc_id") % 7 == 2, filter_bytes, shared=500).collect()
    assert len(found) == len(texts)
    # A filter takes a few n-grams in a thousand for others.
    assert sum(abs(r.score - want[r.doc_id]) for r in found) < 0.01 * sum(r.n_tokens for r in found)


def test_model_scores_send_counts_once_and_look_up_each_rare_word_once(spark, monkeypatch):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    seen = Counter(w for r in docs.collect() for w in [*words(r.text), b" end"])
    least = next(2**k for k in range(40) if sum(n >= 2**k for n in seen.values()) <= 500)
    rare = [n for n in seen.values() if n < least]
    grouped, joined = [], []
    group_by, join = type(docs).groupBy, type(docs).join
    monkeypatch.setattr(type(docs), "groupBy", lambda df, *by: grouped.append(by) or group_by(df, *by))
    monkeypatch.setattr(type(docs), "join", lambda df, *to: joined.append(df) or join(df, *to))
    score_texts(docs, F.lit(False), shared=500)
    monkeypatch.undo()
    # The counts of words and pairs, and those of followers.
    assert sum("bucket" in by for by in grouped) == 2
    assert sum(df.count() for df in joined) <= sum(rare) + len(rare) + docs.count()


# Credentials in this file are made up for the tests.
def test_secret_spans_match_plain_expressions(spark):
    parts = ["token", "Secret", "api_key", " ", "=", ":", '"', "abc", "abcdef12", "AKIA", "ABCDEFGH12345678",
             "0123456789abcdef", "é", "😀", "\n"]
    texts = random_texts(7, parts, 2_000, 20)
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for r in find_secrets(table(spark, texts)).select("doc.doc_id", "sure").collect():
        t = texts[r.doc_id] or ""
        want = [(m.start(), 0, m.end()) for m in assign.finditer(t) if len(m[2]) >= 6]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 20]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 24]
        assert [tuple(s) for s in r.sure] == sorted(want)


def test_weak_parts_count_only_near_their_complement(spark):
    value, access = "Ab1/" * 10, "AKIA" + "Q7" * 8
    docs = table(spark, [f"id {access} key {value}.", f"key {value}.", f"{access} {'far ' * 100}{value}.", None])
    found = {r.doc_id: [KINDS[s.kind] for s in r.spans] for r in find_secrets(docs).select("doc.doc_id", "spans").collect()}
    assert found == {0: ["access", "value"], 1: [], 2: ["access"], 3: []}
    masked = {r.doc_id: r.text for r in mask_secrets(docs).collect()}
    assert masked[0] == f"id {MASK} key {MASK}." and masked[1] == f"key {value}." and masked[3] is None
    assert mask_secrets(docs).columns == docs.columns


def test_leaks_are_found_with_other_numbers_and_names(spark):
    ask = "If Anna drives 120 km in 2 hours, how far will Anna drive in 5 hours at the same speed?"
    same = "Quiz: If Bob drives 90 km in 3 hours, how far will Bob drive in 7 hours at the same speed?"
    mixed = "If Bob drives 90 km in 3 hours, how far will Carl drive in 7 hours at the same speed?"
    benchmark = spark.createDataFrame([(1, ask), (2, ask), (3, None)], "item_id long, text string")
    docs = table(spark, [ask.upper(), same, mixed, *ODD])
    found = {(r.doc_id, r.item_id, r.changed) for r in find_leaks(docs, benchmark).collect()}
    assert (1, 1, True) in found and not {i for i, _, _ in found} & {2, 3, 4, 5, 6, 7, 8}
    kept = drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns and 1 not in {r.doc_id for r in kept.collect()}


def test_questions_with_new_parameters_are_found(spark):
    # Made-up questions, each asked again with other numbers and names, some of them equal by chance.
    pick = random.Random(8)
    verbs, things = ["buys", "sells", "paints", "counts", "packs"], ["sacks", "boxes", "pencils", "melons", "shelves", "tickets"]
    frames = {" ".join(["At noon {a} %s {x} %s and {b} %s {y} %s" % tuple(f(p) for p in (verbs, things) * 2 for f in (pick.choice,)),
                        "for {z} coins, so how many %s does {a} still need" % pick.choice(things)]) for _ in range(60)}
    names, value = ["Anna", "Bob", "Clara", "David"], lambda: pick.randint(1, 5)
    fill = lambda f: f.format(**dict(zip("ab", pick.sample(names, 2))), x=value(), y=value(), z=value())
    frames = sorted(frames)
    benchmark = spark.createDataFrame([(i, fill(f)) for i, f in enumerate(frames)], "item_id long, text string")
    docs = table(spark, [f"A riddle. {fill(f)}? Answer below." for f in frames])
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()}
    assert sum((i, i) in found for i in range(len(frames))) >= 0.9 * len(frames)


def test_short_questions_and_those_of_numbers_are_found_whole(spark):
    asks = ["What is 7 times 8?", "Add 1 2 3 4 5 6 7 8 9 10 11 12", "Who wrote Faust?"]
    benchmark = spark.createDataFrame(list(enumerate(asks)), "item_id long, text string")
    docs = table(spark, [f"Quiz. {asks[0]} And: {asks[0]}", f"{asks[1]}, please", "so who wrote faust", "What is 7 times 9?",
                         "Who wrote", "Add 1 2 3 4 5 6 7 8 9 10 12 11", *ODD])
    found = sorted((r.doc_id, r.item_id, r.words, r.changed) for r in find_leaks(docs, benchmark).collect())
    assert found == [(0, 0, 5, False), (1, 1, 13, False), (2, 2, 3, False)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (count_tokens(docs), encode_texts(docs), judge_documents(docs, labels), similar.group_similar(docs),
                   repeats.remove_repeats(docs), score_texts(docs, F.lit(False)), find_secrets(docs),
                   find_leaks(docs, benchmark), drop_leaks(table(spark, ODD[:0]), benchmark)):
        assert result.collect() == []
