import time

from pyspark.sql import functions as F

from runnel.llm.html_text import extract_text, main_text

LONG = "This sentence of the article is long enough to be taken for text. " * 2


def test_keeps_the_article_and_nothing_of_its_frame():
    page = f"""<html><head><title>no</title><style>p{{}}</style><script>var a = "<p>no</p>";</script></head><body>
      <nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies.</div>
      <article><h1>Title &amp; more</h1><p>{LONG}</p><p>Caf&eacute;&nbsp;&#33;
        <b>bold</b><br>next</p><!-- no --><aside>{LONG}</aside><p>{LONG}</p></article>
      <div id="comments"><p>{LONG}</p></div><form><p>{LONG}</p></form><footer>&copy; nobody</footer></body></html>"""
    assert extract_text(page) == "\n\n".join(["Title & more", LONG.strip(), "Café ! bold next", LONG.strip(), LONG.strip()][:4])


def test_odd_pages(spark):
    pages = [None, "", "plain text", "<p>open", "<p>a < b", "<", "<div class='", "<p></p>" * 3000, "<nav>" * 200 + "x"]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "page_id int, html string")
    found = [r[0] for r in rows.orderBy("page_id").select(main_text(F.col("html"))).collect()]
    assert found == ["", "", "plain text", "open", "a < b", "<", "<div class='", "", ""]


def test_keeps_articles_in_wrappers_and_lists_of_links_in_articles():
    links = "".join(f'<li><a href="/{i}">Part {i}</a></li>' for i in range(5))
    article = f"<article><p>{LONG}</p><ul>{links}</ul><p>The end.</p></article>"
    text = "\n\n".join([LONG.strip(), *[f"Part {i}" for i in range(5)], "The end."])
    for wrapper in ('div class="site no-sidebar"', 'div id="page-wrapper" class="sidebar"', 'form id="all"', "div"):
        page = f'<body><{wrapper}><div class="site-header">Menu</div>{article}</{wrapper.split()[0]}></body>'
        assert extract_text(page) == text, wrapper


def test_frames_named_with_other_words_are_dropped():
    for name in ("reader-comments", "comment-body", "user-comments", "related-articles", "google-ad", "left_sidebar_2"):
        assert extract_text(f'<article><p>{LONG}</p></article><div class="{name}"><p>{LONG}</p></div>') == LONG.strip(), name
    for name in ("no-comments", "ad-free", "shared-header-image", "adaptive", "relatedness"):
        assert extract_text(f'<article><div class="{name}"><p>{LONG}</p></div></article>') == LONG.strip(), name


def test_headings_bylines_and_lists_stay():
    links = [f'<li><a href="/{i}">Part {i}</a></li>' for i in range(5)]
    listed = "\n\n".join(f"Part {i}" for i in range(5))
    assert extract_text(f"<body><h1>Title</h1><p>{LONG}</p><ul>{''.join(links)}</ul><p>The end.</p></body>") \
        == f"Title\n\n{LONG.strip()}\n\n{listed}\n\nThe end."
    for opening, text in (("<p><a>By me</a></p><p>May 1</p><p>News</p>", "By me\n\nMay 1\n\nNews"), ("".join(links), listed)):
        assert extract_text(f"<article><h1>Title</h1>{opening}<p>{LONG}</p></article>") == f"Title\n\n{text}\n\n{LONG.strip()}"


def test_unclosed_tags_take_linear_time():
    started = time.perf_counter()
    for page in ('<a "x ' * 40_000, "<a 'x " * 40_000 + ">", "<p " * 40_000, "<!-- " * 40_000):
        extract_text(page)
    assert time.perf_counter() - started < 5
