from kpiforge.llm.main_text import extract, with_main_text

SENTENCE = "The river rose, slowly at first; then the town, which had seen worse, moved its carts uphill. "
PAGE = f"""<!doctype html><html class="has-sidebar"><head><title>Title</title><style>p {{ margin: 0 }}</style></head><body>
<header><a href=/>Home</a></header><nav><ul><li>One<li>Two</ul></nav><div class="cookie-notice">We use cookies, as all do.</div>
<div id="content"><h1>High &amp; dry</h1><p>{SENTENCE * 4}<p>Short.<br>Next&nbsp;line</p><script>if (a < b) {{ "</p>" }}</script>
<ul><li>first item</li><li>second <b>it</b>em</li></ul><!-- <p>hidden</p> --><p>{SENTENCE * 3}</p></div>
<div class="comments"><p>{SENTENCE * 5}</p></div><aside>{SENTENCE}</aside><footer>&copy; 2026</footer></body></html>"""


def test_article_without_its_surroundings():
    text = (SENTENCE * 4).strip()
    assert extract(PAGE) == "\n\n".join(["High & dry", text, "Short. Next line", "first item", "second item", (SENTENCE * 3).strip()])


def test_headings_and_last_sections_stay_on_long_pages():
    for length in (1, 40):
        body = f"<div class=body>{f'<p>{SENTENCE * 3}</p>' * length}</div>"
        last = f"<div class=end><p>{SENTENCE * 3}</p></div>"
        for tag in ("article", "div"):
            found = extract(f"<body><nav>Menu</nav><{tag}><h1>High and dry</h1>{body}{last}</{tag}><footer>End</footer></body>")
            assert found.split("\n\n") == ["High and dry", *[(SENTENCE * 3).strip()] * (length + 1)]


def test_wrappers_named_after_what_is_beside_the_article():
    text = (SENTENCE * 3).strip()
    comments = f"<div class=comments><article class=comment><p>{SENTENCE * 9}</p></article></div>"
    for names in ('class="content has-sidebar"', 'id="page" class="no-ads"'):
        for tag in ("article", "div"):
            page = f"<div {names}><div class=sidebar>Read more.</div><{tag}><p>{text}</p></{tag}>{comments}</div>"
            assert extract(f"<body><div class=menu>Menu</div>{page}</body>") == text


def test_ratios_tell_menus_from_lists_in_the_article():
    """Neither list has a name: only the text and punctuation of their paths set them apart."""
    prose = f"<p>{SENTENCE * 2}</p>" * 3
    labels = "<ul>" + "<li><a href=/x>Travel</a></li>" * 6 + "</ul>"
    sources = "<ol>" + f"<li><a href=/y>{SENTENCE * 3}</a></li>" * 3 + "</ol>"
    found = extract(f"<body><div><h1>High and dry</h1>{labels}{prose}{sources}</div></body>").split("\n\n")
    assert found == ["High and dry", *[(SENTENCE * 2).strip()] * 3, *[(SENTENCE * 3).strip()] * 3]


def test_sections_with_names_of_labels_stay_where_they_hold_prose():
    parts = f"<section class=social-history><p>{SENTENCE}</p></section><p class=legal>{SENTENCE}</p><div class=social>Share</div>"
    found = extract(f"<body><article><p>{SENTENCE * 3}</p>{parts}<div class=comments><p>{SENTENCE}</p></div></article></body>")
    assert found.split("\n\n") == [(SENTENCE * 3).strip(), SENTENCE.strip(), SENTENCE.strip()]


def test_menus_go_at_any_depth():
    page = "<div>" * 3000 + f"<nav>Menu</nav><div class=menu>Home</div><p>{SENTENCE}</p>" + "</div>" * 3000
    assert extract(page) == SENTENCE.strip()


def test_damaged_and_odd_pages(spark):
    deep = "<div>" * 5000 + "deep text" + "</div>" * 5000
    pages = [(1, "u", None), (2, None, ""), (3, "u", "<p>"), (4, "u", "plain words"), (5, "u", "<p>open <b>tags<p>here &#x41;&bogus; &lt;"),
             (6, "u", deep), (7, "u", "<nav>only a menu</nav>"), (8, "u", "< b > <a href='x>y"), (8, "u", "</div></p>end")]
    rows = with_main_text(spark.createDataFrame([(*p, "t") for p in pages], "page_id long, url string, html string, text string")).collect()
    found = {(r["page_id"], r["text"]) for r in rows}
    assert len(rows) == len(pages)
    assert {(1, ""), (2, ""), (3, ""), (4, "plain words"), (5, "open tags\n\nhere A&bogus; <"), (6, "deep text"), (7, ""), (8, "end")} <= found
    assert with_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_long_pages_are_read_whole():
    """A page of about eight million characters with an unclosed comment and quotes at the end."""
    page = "<article>" + f"<p>{SENTENCE}</p>" * 80_000 + "<!-- " + "<a \"" * 10_000
    assert extract(page).count("The river rose") == 80_000
