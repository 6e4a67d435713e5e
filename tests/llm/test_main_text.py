import html
import itertools
import random
import re

from tallyflow.llm.main_text import extracted_text, main_text, minimum_cut, page_main_text


def test_cut_costs_as_little_as_any_labelling():
    rng = random.Random(3)
    for _ in range(200):
        n = rng.randint(1, 7)
        odds = [rng.choice([-3, -1, -0.5, 0, 0.5, 1, 2, 4]) for _ in range(n)]
        edges = [(a, b, rng.choice([0.25, 1, 2])) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]

        def cost(kept):
            return (sum(x for x, k in zip(odds, kept) if x > 0 and not k) - sum(x for x, k in zip(odds, kept) if x < 0 and k)
                    + sum(w for a, b, w in edges if kept[a] != kept[b]))

        best = min(cost(k) for k in itertools.product([True, False], repeat=n))
        assert abs(cost(minimum_cut(odds, edges)) - best) < 1e-6


PROSE = "The committee met on Tuesday to discuss the new bridge, and most members spoke in favour of building it soon."


def test_boilerplate_around_and_within_the_article_goes():
    page = f"""<html><head><title>Bridge | Site</title><style>p {{}}</style></head><body class="has-sidebar">
      <header><h1>Site name</h1><nav><a href=/>Home</a></nav></header>
      <div class="cookie-notice"><p>{PROSE} We use cookies.</p></div>
      <main><article><h1>A new\n bridge</h1><p>{PROSE}<p>Yes.<div class="ad"><p>{PROSE} Buy now.</p></div>
      <ul><li>one<li><a href=x>two</a></ul><blockquote>&ldquo;Fine&rdquo; &amp; good</blockquote>
      <form><label>Your mail</label><input></form><script>var a = "<p>no</p>";</script></article>
      <section id="comments"><article><p>{PROSE} First comment!</p></article></section></main>
      <aside><p>{PROSE} Also read this.</p></aside><footer>&copy; Site</footer></body></html>"""
    assert main_text(page) == f"A new bridge\n{PROSE}\nYes.\none\ntwo\n“Fine” & good"


def test_topics_in_the_class_of_an_article_are_no_adverts():
    page = f"""<article class="post tag-cookies category-advertising"><p>{PROSE}</p></article>
      <article class="promo"><p>{PROSE} Buy.</p></article><article class="comment-item"><p>{PROSE} First!</p></article>"""
    assert main_text(page) == PROSE


def test_pages_without_article_elements():
    page = f"""<div id="menu"><a href=1>Start</a> <a href=2>News</a></div>
      <div id="wrap"><div class="post-content"><h2>Bridge</h2><p>{PROSE}</p><p>Short.</p><p>{PROSE}</p></div></div>
      <div><a href=3>Terms</a> <a href=4>Contact</a></div><div class="copyright">All rights reserved</div>"""
    assert main_text(page) == f"Bridge\n{PROSE}\nShort.\n{PROSE}"
    plain = f"<table><tr><td><a href=1>Start</a><br><a href=2>News</a><td><p>{PROSE}<p>Short.<p>{PROSE}</table>"
    assert main_text(plain) == f"{PROSE}\nShort.\n{PROSE}"


def test_stored_pages_give_their_articles(spark, small_dir):
    got = {r["page_id"]: r for r in page_main_text(spark, small_dir).collect()}
    pages = spark.read.parquet(f"{small_dir}/pages.parquet").collect()
    assert len(got) == len(pages)
    for page in pages:
        article = re.search("<article>(.*?)</article>", page["html"], re.S)[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", " ", b)).split()) for b in re.split("</?(?:h1|p)>", article)]
        wanted = "\n".join(b for b in blocks if b)
        assert (got[page["page_id"]]["text"], got[page["page_id"]]["n_chars"]) == (wanted, len(wanted))


def test_odd_rows_and_empty_tables(spark):
    schema = "page_id long, url string, html string, text string, n_chars string"
    odd = [(1, None, None), (2, "u", ""), (3, "u", "<"), (4, "u", "no markup at all"), (4, "u", "<!-- open"), (None, "u", "</p></div><p>"),
           (5, "u", "<article><p>" + "word " * 200_000), (6, "u", "<div>" * 20_000 + "deep"), (7, "u", "<script>never closed <p>x"),
           (8, "u", "<article>" + "<p>a line.</p>" * 20_000)]
    got = extracted_text(spark.createDataFrame([(*r, "a", "b") for r in odd], schema)).collect()
    assert len(got) == len(odd) and all(r["text"] is not None for r in got)
    texts = {r["page_id"]: r["text"] for r in got if r["page_id"] not in (4, None)}
    assert [texts[i] for i in (1, 2, 7)] == ["", "", ""]
    assert len(texts[5]) == 999_999 and texts[8].count("\n") == 19_999
    assert extracted_text(spark.createDataFrame([], schema)).collect() == []
