"""Mixing, sharding, tokens, archives, page text and nearest neighbours on small made-up rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraglens.llm import bpe, html_text, mixing, neighbours, sharding, token_counts, warc
from fraglens.llm.common import store


def texts(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string, slot string")


def test_mix_meets_targets_and_repeats_at_most_twice(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(1, 90), "abcd"[i % 4] if i % 3 else "a", "", "") for i in range(800)]
    rows += [(900, "one two", None, "", ""), (901, None, "a", "", ""), (902, "", "e", "", "")]
    pieces, sized = mixing.mix(texts(spark, rows))
    sizes, pieces = {r.doc_id: r for r in sized.collect()}, pieces.collect()
    assert sizes.keys() == {r[0] for r in rows} and all(r.size == len((t or "").split()) for _, t, *_ in rows[:1] for r in [sizes[0]])
    taken = Counter()
    for p in pieces:
        taken[p.doc_id] += p.n_words
    by_source = Counter()
    for i, n in taken.items():
        assert n <= 2 * sizes[i].size
        by_source[sizes[i].source] += n
    for r in sizes.values():
        assert abs(by_source[r.source] - r.target) < 1 and r.target <= 2 * r.source_size
    goal = sum({r.source: r.target for r in sizes.values()}.values())
    assert goal == pytest.approx(1.5 * sum(r.size for r in sizes.values()))
    filled = Counter()
    for p in pieces:
        filled[p.slot, p.source] += p.n_words
    assert sorted(slot for slot, _ in filled) == list(range(len(filled)))  # each slot holds one block, and none is left out
    for source, n in by_source.items():
        own = [filled[s] for s in sorted(filled, key=lambda s: s[0]) if s[1] == source]
        assert own[:-1] == [mixing.BLOCK] * (len(own) - 1) and sum(own) == n
    again, _ = mixing.mix(texts(spark, rows[::-1]))
    assert sorted(map(str, again.collect())) == sorted(map(str, pieces))


def test_schedule_spreads_each_source(spark):
    sources = spark.createDataFrame([("a", 300), ("b", 100), (None, 100)], "source string, blocks long")
    slots = mixing.schedule(sources).collect()
    assert sorted(s.slot for s in slots) == list(range(500))
    for source, share in (("a", 0.6), ("b", 0.2), (None, 0.2)):
        own = sorted((s.slot, s.rank) for s in slots if s.source == source)
        assert [r for _, r in own] == list(range(round(share * 500)))
        for end in (50, 125, 250, 400):
            assert abs(sum(s < end for s, _ in own) - share * end) < 10


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(i, f"text {i} " * (i % 40 + 1), "", "", "") for i in range(1500)]
    rows += [(2000 + i, "same " * (i % 60 + 5), "", "", "") for i in range(600)] + [(5000, None, "", "", ""), (5001, "", "", "", "")]
    got = sharding.assign(texts(spark, rows), 8).collect()
    size, slots, groups = Counter(), defaultdict(list), defaultdict(set)
    text = {r[0]: r[1] for r in rows}
    for r in got:
        assert r["size"] == len((text[r.doc_id] or "").encode()) + 1
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        groups[text[r.doc_id]].add(r.shard)
    assert len(got) == len(rows) and len(size) == 8 and max(size.values()) < 1.03 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(g) > 1 for t, g in groups.items() if t and t.startswith("same")) <= 3


def test_full_shards_split_no_pairs_and_a_hot_text_as_little_as_possible(spark):
    rows = [(i, f"pair {i // 2:05}", "", "", "") for i in range(4000)] + [(5000 + i, "hot  00000", "", "", "") for i in range(2000)]
    groups, size = defaultdict(set), Counter()
    for r in sharding.assign(texts(spark, rows)).collect():
        groups[r.text_crc32].add(r.shard)
        size[r.shard] += r["size"]
    assert sorted(map(len, groups.values()))[-2:] == [1, 6]  # a third of 16 shards
    assert len(size) == 16 and max(size.values()) < 1.03 * min(size.values())


def test_bpe_tree_equals_encoding_at_once():
    codec, rng = bpe.Codec.of(bpe.read_ranks(bpe.default_ranks())), random.Random(4)
    for kind in ("ab 1'", "a'srelvd \n\t!", "  \n　x", "漢字、a1。 ", "éà'm \xa0\x1c12"):
        for size in (0, 1, 7, 60, 700):
            text = "".join(rng.choice(kind) for _ in range(size))
            whole = codec.encoding.encode_ordinary(text)
            for leaf in (1, 5, 64):
                assert codec.encode(text, leaf).tolist() == whole
                assert codec.decode(np.array(whole, np.int64), leaf) == text.encode()


def test_bpe_of_long_runs():
    """Runs of white space that the pattern's own engine gives up on, and shorter ones that it can check."""
    codec, rng = bpe.Codec.of(bpe.read_ranks(bpe.default_ranks())), random.Random(6)
    for _ in range(60):
        text = "".join(rng.choice([" " * rng.randrange(990, 1020), "\n" * 1100, "x", " y", "!", "\u3000" * 1001, "'s"]) for _ in range(12))
        assert codec.encode(text, 300).tolist() == codec.encoding.encode_ordinary(text)
    for text in (" " * 1_500_000, "\n" * 1_500_000 + " x", "=" * 100_000):
        assert codec.decode(codec.encode(text)) == text.encode()


def test_bpe_tables_round_trip(spark):
    rows = [(1, "Straße, and so on\n", "", "", ""), (2, None, "", "", ""), (3, "", "", "", ""), (4, "x y " * 20_000, "", "", "")]
    decoded = {r.doc_id: bytes(r.bytes) for r in bpe.decode(bpe.encode(texts(spark, rows))).collect()}
    assert decoded == {r[0]: (r[1] or "").encode() for r in rows}
    proof = {r.doc_id: r for r in bpe.digest(texts(spark, rows)).collect()}
    assert all(proof[i].decoded_sha256 == hashlib.sha256(t).hexdigest() for i, t in decoded.items())


def test_tokens_crossing_a_boundary_go_by_the_rule():
    tokens, sections = np.array([2, 7, 8, 12]), np.array([3, 8, 12])  # the second token covers 1 of one and 4 of the next
    assert [token_counts.allocate(tokens, sections, r)[0].tolist() for r in token_counts.RULES] == [[2, 1, 1], [1, 2, 1], [1, 2, 1]]
    assert token_counts.allocate(tokens, sections, "most")[1] == 1


def test_token_counts_add_up(spark):
    rows = [(1, "first line\n\n\nlast", "", "", ""), (2, None, "", "", ""), (3, "\n", "", "", ""), (4, "plain", "", "", "")]
    got = {r.doc_id: r for r in token_counts.count_by_section(texts(spark, rows)).collect()}
    assert {i: r.n_sections for i, r in got.items()} == {1: 4, 2: 0, 3: 1, 4: 1}
    assert all(sum(r.section_tokens) == r.n_tokens for r in got.values())


def test_warc_round_trip_with_segments(spark):
    pages = [(5, "http://a.example/x y", "WARC/1.1\r\n\r\nné\r\n" * 40), (3, "http://b.example/", "same"), (4, None, "same"),
             (9, "http://c.example/", None), (8, "http://d.example/", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = f"{store(spark).folder}/archives"
    warc.write(table, folder, chunk=100)
    rows = warc.read(spark, folder).orderBy("page_id", "chunk").collect()
    payload = defaultdict(bytes)
    for r in rows:
        payload[r.page_id] += bytes(r.data)
        assert len(r.data) <= 102
    last = {r.page_id: r for r in rows if r["last"]}
    for i, _, html in pages:
        data = (html or "").encode()
        assert last[i].payload_bytes == len(data)
        assert last[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert payload[i] == (b"" if i in (4, 9) else data)
    assert {i: r.refers_to for i, r in last.items()} == {3: None, 4: 3, 5: None, 8: None, 9: 8}
    path = folder.removeprefix("file:")
    raw = b"".join(gzip.open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".gz"))
    assert raw.startswith(b"WARC/1.1\r\n") and raw.endswith(b"\r\n\r\n") and raw.count(b"WARC-Type: continuation") > 3


PAGE = """<html><head><title>t</title></head><body><nav><ul><li>Home<li>{0}</ul></nav><div class="cookie-notice">We use {0}</div>
<div class=wrap><p>Welcome to this site</p><div class="entry"><h2>Story {0}</h2><p>A <b>bold</b>er &amp; {0}<br>line {0}<p>shared</div></div>
<section id="comments"><p>first! {0}</section><form>mail {0}</form><script>var a="</p>{0}"</script><footer>(c)</footer></body></html>"""


def test_template_text_and_boilerplate_go(spark):
    pages = [(i, f"http://Site.example/{i}", PAGE.format(f"x{i}")) for i in range(8)]
    pages += [(20, None, None), (21, "http://one.example/", "<p>only  text"), (22, "http://two.example/", "<article>A</article><p>B</p>")]
    got = {r.page_id: r for r in html_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for i in range(8):
        assert got[i].text == f"Story x{i} A bolder & x{i} line x{i} shared"  # the greeting goes, the story's own last line stays
        assert got[i].n_chars == len(got[i].text)
    assert (got[20].text, got[21].text, got[22].text) == ("", "only text", "A")


def page_texts(spark, pages):
    table = spark.createDataFrame([(i, f"http://site.example/{i}", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in html_text.extract(table).orderBy("page_id").collect()]


def test_empty_and_error_pages_leave_the_template(spark):
    pages = [f"<body><div class=top>Our site</div><div class=entry><p>Story {i}</div></body>" for i in range(12)]
    assert page_texts(spark, [*pages, None, "", "<h1>502</h1>"]) == [f"Story {i}" for i in range(12)] + ["", "", "502"]


def test_notices_on_some_pages_go_and_repeated_articles_stay(spark):
    story = "<p>Told {0} times<div class=chart>Chart</div><p>The end"
    pages = [f"<body><div id=post-{i}><p>Story {i}{'<div class=zone>Down tonight</div>' if i % 2 else ''}</div>" for i in range(20)]
    pages += [f"<body><div id=post-30>{story.format('many')}</div>" for i in range(6)]
    assert page_texts(spark, pages) == [f"Story {i}" for i in range(20)] + ["Told many times Chart The end"] * 6


@pytest.mark.parametrize("count", [1, 2, 4, 5, 9])
def test_articles_keep_their_own_headings_however_many_pages_a_host_has(spark, count):
    story = ("<header><h1>Title</h1></header><h2>Summary</h2><p>Story {0}</p><div class='search-results-explained'>Found {0}</div>"
             "<div class='share-buttons'>Share</div><footer>Tags</footer>")
    marked = [f"<body><div>Our site</div><article>{story.format(i)}</article></body>" for i in range(count)]
    assert page_texts(spark, marked) == [f"Title Summary Story {i} Found {i}" for i in range(count)]


@pytest.mark.parametrize("count", [2, 5, 9])
def test_the_template_finds_articles_that_nothing_marks(spark, count):
    pages = [f"<body><div class=top>Our site</div><div class=text><h2>Summary</h2><p>Story {i}</div><div class=end>Call us</div></body>" for i in range(count)]
    assert page_texts(spark, pages) == [f"Summary Story {i}" for i in range(count)]
    assert html_text.main_text(pages[0], set()) == "Our site Summary Story 0 Call us"


def test_template_decides_between_marked_articles(spark):
    """A made-up offer that every page marks as an article is template; a page with nothing else keeps it."""
    offer = "<body><div class=lead><article>Our offer</article></div>"
    pages = [f"{offer}<article><h2>Summary</h2>Story {i}</article>" for i in range(9)] + [offer]
    assert page_texts(spark, pages) == [f"Summary Story {i}" for i in range(9)] + ["Our offer"]


def test_names_around_the_article_keep_it():
    story = "<h1>Title</h1><p>A story of some length.</p><div class=share>Share it</div>"
    for page in (f'<body class="sidebar-left"><nav>Home</nav><article>{story}</article></body>',
                 f'<body><p>Site</p><div class="content no-sidebar"><article>{story}</article></div></body>',
                 f'<body><p>Site</p><div class="content no-sidebar">{story}</div></body>'.replace("<p>Site</p>", ""),
                 f'<form id=page><p>Site</p><main class="sidebar-left"><article class="post widget">{story}</article></main></form>',
                 f'<article>{story}</article><div id=comments><article>{"A longer comment. " * 9}</article></div>'):
        assert html_text.main_text(page, set()) == "Title A story of some length."
    teaser = '<div><p>The whole story, without an article element.</p></div><div class="related"><article>Other</article></div>'
    assert html_text.main_text(teaser, set()) == "The whole story, without an article element."


def test_icons_and_open_buttons_cut_nothing_off():
    for page in ('<p>one <svg class="icon" /> two<p>three', "<p>one <button>two<p>three", "<p>one <iframe src=x/> two<p>three",
                 "<article><p>one <button>two<p>three</article><footer><button>Send</button></footer>",
                 "<p>one <svg><svg><text>x</text></svg><text>y</text></svg>two<select><option>z</select><p>three<!-- <p>four"):
        assert html_text.main_text(page, set()) == "one two three"


def test_deeply_nested_page():
    paths, found = html_text.blocks("<div>" * 50_000 + "deep" + "</nav></div>" * 50_000 + "out")
    assert len(paths) == 50_000 and [b[1] for b in found] == ["deep", "out"] and found[1][0] == ""


def test_repeated_vectors_count_once(spark):
    rows = [(i, [1.0, float(i)]) for i in range(6)]
    table = spark.createDataFrame(rows * 2 + [(3, [9.0, 9.0])], "vec_id long, embedding array<double>")
    got = neighbours.search(table, F.col("vec_id") == 3, k=4).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in got] == [(1, 5, 16.0), (2, 4, 13.0), (3, 2, 7.0), (4, 1, 4.0)]


def test_neighbours_against_brute_force(spark):
    rng = np.random.RandomState(3)
    centres = rng.randn(12, 16)
    rows = [(i, (centres[i % 12] + 0.3 * rng.randn(16)).tolist()) for i in range(3000)]
    rows += [(3000 + i, rows[40][1]) for i in range(200)]
    bad = [(4000, None), (4020, [0.0] * 16), (4040, [float("nan")] * 16), (4060, [None] * 16), (4080, [1.0])]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in neighbours.search(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    vectors, ids = np.array([v for _, v in rows]), np.array([i for i, _ in rows])
    assert set(got) == {i for i in ids if i % 20 == 0}
    hits = 0
    for query, found in got.items():
        score = (vectors * vectors[ids == query][0]).sum(1)
        order = [i for i in ids[np.lexsort((ids, -score))] if i != query][:20]
        assert len(found) == 20 and query not in dict(found)
        assert found == sorted(found, key=lambda f: (-f[1], f[0]))
        hits += len(set(order) & set(dict(found)))
    assert hits >= 0.9 * 20 * len(got)
    few = neighbours.search(table.where("vec_id < 3"), F.lit(True)).collect()
    assert len(few) == 6 and neighbours.search(table.where("vec_id >= 4000 and vec_id < 4070"), F.lit(True)).count() == 0
