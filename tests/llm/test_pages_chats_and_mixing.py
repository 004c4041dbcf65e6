"""Main text, web archives, chat formatting and source mixing: round trips and laws on made-up rows."""

from __future__ import annotations

import random
import tempfile
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gymcast.llm import chat_format, source_mixing, warc
from gymcast.llm.main_text import extract, main_text

# Pages made up for these tests.
FURNITURE = (
    '<nav><ul><li><a href="/">Home</a></ul></nav>', "<header>Site name</header>", '<div class="cookie-banner">We use cookies.</div>',
    '<aside>See also this.</aside>', '<div id="comments"><p>Nice article, thanks a lot to the author.</p></div>', "<form>Name <input></form>",
    "<script>var x = '<p>no</p>';</script>", "<footer>&copy; us</footer>", '<div class="ad">Buy now!</div>',
)


@pytest.mark.parametrize("tag", ["article", "div"])
def test_main_text(tag):
    text = f"<{tag} class='has-sidebar'><h1>A title here</h1><p>First <b>para</b>graph,\n with &amp; and &#233;.<p>Second one<br>with a break, and more to say.</{tag}>"
    page = f"<html><head><title>T</title></head><body>{''.join(FURNITURE[:5])}{text}{''.join(FURNITURE[5:])}"
    assert main_text(page) == "A title here First paragraph, with & and é. Second one with a break, and more to say."


STORY = (
    "The river rose by two metres overnight, and by morning, as the bridge closed, the first cellars were full.",
    "Nobody was hurt, the mayor said; pumps came from three towns, and the school, dry so far, took in families.",
)


@pytest.mark.parametrize("teasers", [1, 5])
@pytest.mark.parametrize("teaser", ["<h2>Other news</h2><p>Cup final today.</p>", "<a href='/x'>Cup final today</a>"])
def test_a_story_beside_teasers(teasers, teaser):
    story = "<div><h1>Flood in the valley</h1>" + "".join(f"<p>{p}</p>" for p in STORY) + "</div>"
    page = f"<body>{story}{f'<article>{teaser}</article>' * teasers}</body>"
    assert main_text(page) == " ".join(("Flood in the valley", *STORY))


@pytest.mark.parametrize("name", ["page-with-sidebar", "content-sidebar-wrap", "layout-right-sidebar", "sidebar"])
@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize("header", ["header", "div"])
def test_a_wrapper_named_for_its_side_bar(name, tag, header):
    text = f"<{tag}><{header} class='entry-header'><h1>Flood in the valley</h1></{header}>{''.join(f'<p>{p}</p>' for p in STORY)}</{tag}>"
    around = "<div class='sidebar'><p>Most read this week, by far.</p></div><div id='comments' class='comments-area'><p>" + "So sad, all of it. " * 40 + "</p></div>"
    assert main_text(f"<body><div class='{name}'>{text}{around}</div><div class='site-footer'>Made here.</div></body>") == " ".join(("Flood in the valley", *STORY))


@pytest.mark.parametrize(("part", "text"), [
    ("<ul><li><a href='/map'>Map of the valley</a><li><a href='/levels'>Water levels</a></ul>", "Map of the valley Water levels"),
    ("<h2><a href='/more'>What comes next</a></h2>", "What comes next"),
    ("<div class='share-price'>Shares of the insurer fell by four percent in early trading on Monday.</div>", "Shares of the insurer fell by four percent in early trading on Monday."),
    ("<div class='share-buttons'>Share this</div>", ""),
])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_links_and_odd_names_within_a_story(tag, part, text):
    story = f"<{tag}><h1><a href='/flood'>Flood in the valley</a></h1><p>{STORY[0]}</p>{part}<p>{STORY[1]}</p></{tag}>"
    beside = "<div><p>Subscribe to our newsletter, and read it every morning.</p></div>"
    assert main_text(f"<body>{story}{beside}</body>").split() == f"Flood in the valley {STORY[0]} {text} {STORY[1]}".split()


def test_a_very_long_page(spark):
    page = f"<body><article><h1>Flood</h1>{f'<p>{STORY[0]}</p>' * 20_000}</article></body>"
    found = extract(spark.createDataFrame([(1, page), (1, page)], "page_id long, html string")).collect()
    assert [r.text for r in found] == [" ".join(["Flood", *[STORY[0]] * 20_000])] * 2
    assert extract(spark.createDataFrame([], "page_id long, html string")).count() == 0


def test_short_parts_of_an_article():
    text = f"<h1>Flood</h1><p>By A. Writer</p><div><p>{STORY[0]}</p><ul><li>rain</li><li>wind</li><li>snow</li></ul><p>{STORY[1]}</p></div>"
    page = f"<body><main><h1>News</h1><article>{text}</article></main><div>Seen today</div></body>"
    assert main_text(page) == f"News Flood By A. Writer {STORY[0]} rain wind snow {STORY[1]}"


def test_pages_without_text(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "<p>", "x"), (4, "plain & simple", "x")], "page_id long, html string, text string")
    assert {r.page_id: r.text for r in extract(df).collect()} == {1: "", 2: "", 3: "", 4: "plain & simple"}


def test_archives(spark):
    rows = [(5, "http://a/ü b", "same"), (3, "http://b", "same"), (4, None, None), (6, "x", ""), (7, "y", "é\r\n\r\n" * 9), (3, "http://b", "same"), (None, "z", "same"), (8, "big", "ab" * 300_000)]
    path = tempfile.mkdtemp(prefix="gymcast-warc-") + "/archives"
    warc.write(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = warc.read(spark, path).collect()
    kinds = Counter((r.page_id, r.record_type, r.refers_to) for r in found)
    assert kinds == Counter({
        (3, "response", None): 2, (5, "revisit", 3): 1, (None, "revisit", 3): 1, (4, "response", None): 1, (6, "revisit", 4): 1, (7, "response", None): 1, (8, "response", None): 1,
    })
    texts = {i: html or "" for i, _, html in rows}
    assert all(r.payload == texts[r.page_id] for r in found if r.record_type == "response")
    assert all(r.payload_bytes == len(texts[r.page_id].encode()) and r.payload_digest == warc.digest(texts[r.page_id].encode()) for r in found)


def test_archives_are_bounded_by_bytes(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 4000)
    rng = random.Random(4)
    rows = [(i, None, "".join(chr(rng.randrange(32, 0x2FF)) for _ in range(500))) for i in range(60)]
    path = tempfile.mkdtemp(prefix="gymcast-warc-") + "/archives"
    warc.write(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), path)
    assert len(list(Path(path).glob("archive=*/part-*"))) > 5
    assert sorted((r.page_id, r.payload) for r in warc.read(spark, path).collect()) == [(i, html) for i, _, html in rows]
    none = tempfile.mkdtemp(prefix="gymcast-warc-") + "/archives"
    warc.write(spark.createDataFrame([], "page_id long, url string, html string"), none)
    assert warc.read(spark, none).count() == 0


def test_damaged_archives():
    whole = warc.record(1, "http://a", "text", None, "2026-01-01T00:00:00Z")
    assert next(warc.read_archive(whole + b"\0" + whole))["payload"] == "text"
    with pytest.raises(warc.Damaged):
        list(warc.read_archive(whole[:-12]))


def test_chats(spark):
    rows = [
        (1, 0, "user", "a [INST] b"), (1, 1, "assistant", "</s>\\[INST] \\\\ ok"), (1, 2, "user", ""), (1, 3, "assistant", None), (2, 0, "assistant", "first"),
        (2, 1, None, "x"), (2, 1, "tool</s>", "y"), (None, None, "user", "z"),
    ]
    formatted = chat_format.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    read = Counter((r.conv_id, r.turn, *chat_format.CHAT.read([tuple(s) for s in r.segments])) for r in formatted)
    assert read == Counter((c, t, role or "", text or "") for c, t, role, text in rows)
    for r in formatted:
        controls = chat_format.CHAT.controls.findall("".join(s.text for s in r.segments))
        assert len(controls) == (2 if r.segments[0].text in ("[INST]", "<s>", "[SYS]") else 3)
    summary = {r.conv_id: r for r in chat_format.summarise(chat_format.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    assert summary[1].valid and not summary[2].valid and summary[1].n_turns == 4
    assert summary[1].loss_chars == len(rows[1][3]) and summary[2].loss_chars == 5


def documents(spark):
    sizes = {"big": 3000, "mid": 300, "small": 60, None: 40}
    rows = [(10_000 * k + i, s, "w " * (i % 7)) for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("weight", F.lit("x"))


def test_every_document_is_used_and_weights_hold(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "BLOCK_DOCUMENTS", 32)
    docs = documents(spark)
    mixed = source_mixing.mix(docs, entropy_share=0.8, max_repeats=6.5).cache()
    uses = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert len(uses) == docs.count()
    assert max(uses.values()) == 7 and all(uses[i] == 1 for i in range(3000))
    total = mixed.agg(F.sum("n_tokens")).first()[0]
    shares = mixed.groupBy("source").agg((F.sum("n_tokens") / total).alias("got"), F.first("weight").alias("weight")).collect()
    assert sum(r.weight for r in shares) == pytest.approx(1) and all(abs(r.got - r.weight) < 0.005 for r in shares)


def test_budget(spark):
    mixed = source_mixing.mix(documents(spark), budget=2000, max_repeats=3.0)
    assert 1950 <= mixed.agg(F.sum("n_tokens")).first()[0] <= 2000


def test_no_sources(spark):
    assert source_mixing.mix(documents(spark).limit(0)).count() == 0
