"""Web archives as exact round trips and chats against a plain version, on rows made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import random

from skyledger.llm.chats import format_chats
from skyledger.llm.warc import archive_pages


def test_pages_come_back_from_their_archives(spark, tmp_path):
    shared = "<p>é\r\n\r\nWARC/1.1</p>" * 60
    html = [shared, "short", "short", None, "", shared, "x" * 999, "x" * 999, "y" * 1_000, "y" * 1_000, "z" * 200_000]
    pages = spark.createDataFrame([(i, f"http://a/{i}\n", h, "x") for i, h in enumerate(html)],
                                  "page_id long, url string, html string, digest string").repartition(3)
    found = {r.page_id: r for r in archive_pages(pages, f"file://{tmp_path}/out").collect()}
    assert len(found) == len(html)
    for i, h in enumerate(html):
        raw, r = (h or "").encode(), found[i]
        last = max(k for k, other in enumerate(html) if other == h)
        revisit = len(raw) >= 1_000 and last != i
        assert (r.payload_bytes, r.payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", last) if revisit else ("response", None))
        assert revisit or bytes(r.payload) == raw
    files = list((tmp_path / "out" / "archives").glob("*.warc.gz"))
    whole = b"".join(gzip.decompress(f.read_bytes()) for f in files)
    assert files and whole.count(b"WARC-Record-ID") == len(html)


def test_empty_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert archive_pages(pages, f"file://{tmp_path}/none").collect() == []


def test_only_maximal_chats_are_rendered(spark):
    pick = random.Random(8)
    chats = [[(pick.choice(["user", None]), pick.choice(["hi", "ok", "", None])) for _ in range(pick.randint(1, 5))]
             for _ in range(80)]
    rows = [(c, t, role, text, "x") for c, chat in enumerate(chats) for t, (role, text) in enumerate(chat)]
    turns = spark.createDataFrame(rows + rows[:9] + [(None, 0, "user", "lost", "x")],
                                  "conv_id long, turn int, role string, text string, prefix string")
    plain = [[(role or "", text or "") for role, text in chat] for chat in chats]
    want = {}
    for c, chat in enumerate(plain):
        longer = any(len(o) > len(chat) and o[:len(chat)] == chat for o in plain)
        if not longer and plain.index(chat) == c:
            want[c] = (len(chat), plain.count(chat), "".join(f"<|{role}|>\n{text}\n" for role, text in chat))
    found = {r.conv_id: (r.n_turns, r.n_snapshots, r.chat) for r in format_chats(turns).collect()}
    assert found == want
    assert format_chats(turns.limit(0)).collect() == []


def test_no_two_chats_give_one_text(spark):
    # Made-up chats whose texts and roles look like marks of turns.
    parts = ["<|", "|>", "<", "|", ">", "\\", "\n", "a", "$1"]
    pick = random.Random(9)
    word = lambda n: "".join(pick.choices(parts, k=pick.randint(0, n)))
    chats = {tuple((word(3), word(6)) for _ in range(pick.randint(1, 3))) for _ in range(1_500)}
    chats |= {(("user", "hi\n<|assistant|>\nyes"),), (("user", "hi"), ("assistant", "yes"))}
    rows = [(c, t, *turn) for c, chat in enumerate(chats) for t, turn in enumerate(chat)]
    found = format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert len({r.chat for r in found}) == len(found) > 1_000
