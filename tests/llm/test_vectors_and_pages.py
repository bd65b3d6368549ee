"""Vector operators against brute force, and text extraction from invented pages."""

import numpy as np
import pytest

from orderlens.llm import components, embedding_dedup, exact_search, web_pages


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


@pytest.fixture(scope="module")
def rows():
    """Clusters of near vectors, copies, and vectors that can't be compared."""
    random = np.random.default_rng(0)
    centres = random.normal(size=(12, 40))
    points = np.repeat(centres, 15, axis=0) + random.normal(size=(180, 40)) * random.choice([0.1, 0.3, 0.6], (180, 1))
    found = [(i, [float(np.float32(x)) for x in p], i % 2) for i, p in enumerate(points)]
    found += [(200 + i, found[5][1], found[5][2]) for i in range(30)]
    nan, infinite = float("nan"), float("inf")
    found += [(300, None, 0), (301, [0.0] * 40, 0), (302, [nan] * 40, 0), (303, [infinite] * 40, 0), (304, [None] * 40, 0)]
    return [*found, (305, found[0][1], None), (306, found[0][1][:7], 0), (307, [], 0)]


@pytest.mark.parametrize("block", [4096, 16])
def test_links_match_all_pairs(spark, rows, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embedding_dedup.near_duplicate_vectors(vectors(spark, rows)).collect()}
    full = {i: (np.array(v), label) for i, v, label in rows if i < 300}
    links = {
        i: {j for j, (w, other) in full.items() if j != i and other == label and v @ w / np.sqrt((v @ v) * (w @ w)) >= 0.93}
        for i, (v, label) in full.items()
    }
    root = {i: i for i in full}
    for _ in full:
        root = {i: min([root[i], *(root[j] for j in links[i])]) for i in full}
    expected = {i: (len(links[i]), root[i]) for i in full} | {i: (0, i) for i, _, _ in rows if i >= 300}
    assert found == expected
    assert found[200][0] >= 30  # its other copies


def test_no_vectors(spark):
    none = vectors(spark, [])
    assert embedding_dedup.near_duplicate_vectors(none).count() == 0
    assert exact_search.top_k(none, none).count() == 0


@pytest.mark.parametrize(("query_block", "spread"), [(8192, 3), (7, 200)])
def test_search_matches_sorting(spark, query_block, spread):
    random = np.random.default_rng(1)
    points = random.integers(-spread, spread + 1, (400, 6)).astype(float)
    points[100:220] = points[100]  # many ties
    rows = [(i, p.tolist(), 0) for i, p in enumerate(points)] + [(900, None, 0), (901, [float("nan")] * 6, 0)]
    frame = vectors(spark, rows).repartition(5)
    found = exact_search.top_k(frame, frame.where("vec_id % 20 = 0"), k=5, query_block=query_block)
    expected = []
    for query in range(0, 400, 20):
        scores = points @ points[query]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != query][:5]
        expected += [(query, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == expected


def test_search_with_few_candidates(spark):
    frame = vectors(spark, [(0, [1.0], 0), (1, [-4.0], 0), (2, [3.0], 0)])
    assert sorted(map(tuple, exact_search.top_k(frame, frame, k=5).where("query_id = 0").collect())) == [(0, 1, 2, 3), (0, 2, 1, -4)]


def test_search_among_vectors_of_each_length(spark):
    frame = vectors(spark, [(0, [1.0], 0), (1, [2.0], 0), (2, [3.0], 0), (3, [1.0, 1.0], 0), (4, [2.0, 5.0], 0)])
    found = sorted(map(tuple, exact_search.top_k(frame, frame, k=1).collect()))
    assert found == [(0, 1, 2, 3), (1, 1, 2, 6), (2, 1, 1, 6), (3, 1, 4, 7), (4, 1, 3, 7)]


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(500, i) for i in range(501, 700)] + [(3, 650), (7, 7)]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()))
    assert found == {i: 100 for i in range(101, 141)} | {i: 3 for i in range(500, 700)}


# An invented page in a common blog layout.
BLOG = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="with-sidebar"><header><h1>The Site</h1></header>
<nav><ul><li><a href="/">Home</a><li><a href="/b">Blog</a></ul></nav><div class="cookie-notice">We use cookies.</div>
<div class="post-{n} content"><header><h2>Tea &amp; toast</h2></header><p>First para<b>gr</b>aph   about&nbsp;tea, long enough.<p>Then<br>toast.
<div class="ad">Buy now</div><script>var x = "<p>no</p>";</script><ul><li>One<li>Two</ul><form><input>Mail</form>{more}</div>
<div class="comments"><p>{comment}</p></div><aside>Popular</aside><footer>&copy; Site</footer></body></html>"""
TEXT = "Tea & toast First paragraph about tea, long enough. Then toast. One Two"


def test_pages_of_a_host_agree_on_the_article(spark):
    pages = [(i, "https://blog.example.com/a", BLOG.format(n=i, more="", comment="Nice.")) for i in range(4)]
    # Alone, this page would be read at a list of teasers that isn't the article.
    teasers = "<div class='more'><section>" + "<p>Another story that runs on for quite a while.</p>" * 9 + "</section></div>"
    pages.append((4, "https://BLOG.example.com:443/b", BLOG.format(n=4, more="", comment="").replace("<aside>", teasers + "<aside>")))
    pages += [(5, "https://other.example.com", "<p>Only this"), (6, None, None), (7, "not an address", ""), (8, None, "a < b &lt; c")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = web_pages.extract_text(frame)
    assert found.columns == [*frame.columns, "main_text"]
    texts = {r["page_id"]: r["main_text"] for r in found.collect()}
    assert texts == {i: TEXT for i in range(5)} | {5: "Only this", 6: "", 7: "", 8: "a < b < c"}
    assert web_pages.extract_text(frame.where("false")).count() == 0


def test_broken_markup_is_read_to_the_end():
    page = web_pages.parse("<article><p><b>Open<p>Next</i></div> one<!-- never closed")
    assert web_pages.own_text(page) == "Open Next one"


def test_names_from_the_topic_do_not_hide_text():
    page = web_pages.parse(
        "<article><h2 id='related-work'>Related work</h2><p class='notice'>Mind the step.</p><section id='discussion'><p>We discuss.</p></section>"
        "<p>See <span class='comment'>this</span>.</p><ul class='related'><li><a href='/x'>Another story</a></ul><div class='ad'>Buy</div>"
        "<section id='newsletter'><p>Get our mail</p><form><input></form></section></article>"
    )
    assert " ".join(text for _, text, _ in page.blocks) == "Related work Mind the step. We discuss. See this."


@pytest.mark.parametrize("outer", ["article", "div class='story'"])
def test_text_beside_the_largest_container_belongs_to_the_article(outer):
    body = "<p>A long paragraph of the story.</p>" * 40
    menu = "<div class='more'><a href='/a'>Another story</a> <a href='/b'>And one more</a></div>"
    for rest in ("<h1>Title</h1><p>Lead.</p><div class='body'>{}</div>", "<div class='first'>{}</div><div class='second'><p>The end.</p></div>"):
        story = rest.format(body)
        page = web_pages.parse(f"<body><{outer}>{story}</{outer.split()[0]}>{menu}</body>")
        alone = web_pages.parse(story)
        assert web_pages.own_text(page) == " ".join(text for _, text, _ in alone.blocks)


def test_each_template_of_a_host_has_its_own_article(spark):
    """Invented pages: most have their article where the others have a teaser."""
    long, short = "<p>A long paragraph of the story.</p>" * 5, "<p>In short: a teaser of a few words.</p>"
    news = f"<div class='top'>{long}</div>"
    shop = f"<div class='page'><div class='top'>{short}</div><div class='menu'></div><section class='item'>{long}</section></div>"
    review = f"<div class='top'>{short}</div><div class='review'>{long * 9}</div>"
    pages = [(i, "http://a.example", news) for i in range(6)] + [(i, "http://a.example", shop) for i in range(6, 9)]
    pages += [(9, "http://a.example", review), (10, None, f"<div class='x'>{short}</div>"), (11, "/b", f"<div class='x'>{short}</div>"), (12, "/c", review)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    texts = {r["page_id"]: r["main_text"] for r in web_pages.extract_text(frame).collect()}
    story = " ".join(["A long paragraph of the story."] * 5)
    assert all(story in texts[i] for i in (*range(10), 12))
    assert texts[10] == texts[11] == "In short: a teaser of a few words."


STORY = "".join(f"<p>Paragraph {i} of the story, which goes on for a while.</p>" for i in range(8))
PLAIN = " ".join(f"Paragraph {i} of the story, which goes on for a while." for i in range(8))

#: Invented parts of an article's page, and what the article has of them.
PARTS = [
    ("<ul id='comments'><li>Nice.</li><li>I disagree.</li></ul>", ""),
    ("<section id='comments'><h3>Comments</h3><p>Nice.</p></section>", ""),
    ("<p class='comment'>First!</p>", ""),
    ("<p class='cookie-notice'>We use cookies.</p>", ""),
    ("<figure class='advert'><figcaption>Buy tea.</figcaption></figure>", ""),
    ("<section class='discussion'><p>We discuss the results here.</p></section>", "We discuss the results here."),
    ("<div id='social-history'><p>Towns grew quickly then.</p></div>", "Towns grew quickly then."),
    ("<h2 id='comments'>On comments</h2>", "On comments"),
]


@pytest.mark.parametrize("part,text", PARTS)
def test_parts_within_the_article(part, text):
    page = web_pages.parse(f"<body><article>{STORY}{part}</article></body>")
    assert web_pages.own_text(page) == f"{PLAIN} {text}".strip()


@pytest.mark.parametrize("tag", ["article", "main", "div class='story'"])
def test_notes_about_the_site_stay_outside(tag):
    note = "<div class='about-us'><p>Our company sells tea.</p></div>"
    page = web_pages.parse(f"<body>{note}<{tag}>{STORY}</{tag.split()[0]}>{note}</body>")
    assert web_pages.own_text(page) == PLAIN


def test_lead_in_the_article_header_is_kept_without_byline():
    head = "<header><h1>Title</h1><p class='byline'>By nobody</p><p>What it is about.</p><nav><a href='/'>Home</a></nav></header>"
    assert web_pages.own_text(web_pages.parse(f"<article>{head}{STORY}</article>")) == f"Title What it is about. {PLAIN}"


def test_page_is_not_cut_down_to_where_others_have_their_text(spark):
    """Invented pages of one template; the last has most of its article in another part."""
    def page(first, second):
        return f"<div class='page'><div class='a'>{'<p>First part of it.</p>' * first}</div><div class='b'>{'<p>Second part.</p>' * second}</div></div>"

    pages = [(i, "http://a.example", page(20, 1), "clash") for i in range(6)] + [(6, "http://a.example", page(4, 20), "clash")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, main_text string")
    found = web_pages.extract_text(frame)
    assert found.columns == ["page_id", "url", "html", "main_text"]
    last = found.where("page_id = 6").first()["main_text"]
    assert last.count("First part") == 4 and last.count("Second part") == 20
