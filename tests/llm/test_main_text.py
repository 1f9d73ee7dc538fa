import time

import pytest

from kiezmarkt.llm.main_text import extract_main_text, main_text

ARTICLE = "<h1>Head &amp; line</h1><p>First   one, with a <a href=x>link</a>\nand more text. It goes on.<p>Short.<br>Next</p>"


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
      <header><h1>Site name, with a motto. And more.</h1></header><nav><ul><li><a href=/>Home</a></ul></nav>
      <div class="cookie-notice"><p>We use cookies, and more. Accept them, please, now.</p></div><!-- <p>no</p> -->
      <article>{ARTICLE}</article><aside><p>Other stories, many of them. Read on, please.</p></aside>
      <div id=comments><p>A reader says, at great length, that it is so. And so on, and on.</p></div>
      <form><p>Mail, please.</p></form><footer>&copy; Someone, somewhere.</footer></body></html>"""
    assert main_text(page) == "Head & line\n\nFirst one, with a link and more text. It goes on.\n\nShort. Next"


def test_ratios_find_text_in_plain_containers():
    links = "".join(f"<li><a href=/{i}>Topic {i}</a></li>" for i in range(30))
    page = f"<body><div><ul>{links}</ul></div><div class=text>{ARTICLE}<ul><li>one item, here<li>two</ul></div></body>"
    assert main_text(page).startswith("Head & line\n\nFirst one") and main_text(page).endswith("one item, here\n\ntwo")


def test_tables_and_nested_lists_stay_with_their_text():
    long = "<p>" + "A long paragraph, with much to say. " * 30 + "</p>"
    inner = ("<table><tbody><tr><td>Size<td>12</tbody></table><ul><li>Tools<ul><li>Saw<ul><li><a href=/s>Blade</a></ul></ul></ul>"
             "<div class=share><p>Share this</p></div>")
    menu = "<div id=top><ul><li><a href=/>Home</a></ul></div>"
    for start, end in (("<article>", "</article>"), ("<main><div>", "</div></main>"), ("<div class=text>", "</div>")):
        blocks = main_text(f"<body>{menu}{start}{long}{inner}{end}</body>").split("\n\n")
        assert blocks[1:] == ["Size", "12", "Tools", "Saw", "Blade"]


def test_odd_pages(spark):
    pages = [(1, "u", None, 0), (2, None, "", 0), (3, "u", "plain text", 0), (4, "u", "<p>open <b>tags &lt;x&gt; <i", 0),
             (None, "u", "<article><p>" + "long, text. " * 50_000 + "</article>", 0), (1, "u", None, 0)]
    rows = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string, n_chars int")).collect()
    assert [r.text for r in rows[:3]] == ["", "", "plain text"]
    assert rows[3].text.startswith("open tags <x>")
    assert rows[4].n_chars == len("long, text. ") * 50_000 - 1 and len(rows) == 6


LINES = ["Head line", "The first one, with a link. It goes on for a while, as texts do.", "The last one, which is long enough too."]
PARTS = f"<h1>{LINES[0]}</h1><p>{LINES[1]}</p><p>{LINES[2]}</p>"


@pytest.mark.parametrize("page", [
    f"<div class=has-sidebar><article>{PARTS}</article><div class=sidebar><p>Other things, many of them, are here.</p></div></div>",
    f"<form id=page action=/><div><article>{PARTS}</article></div><div class=footer><p>Someone, somewhere, some day.</p></div></form>",
    f"<form id=page action=/><div>{PARTS}</div><div class=menu><a href=/>Home</a></div></form>",
    f"<div class='search widget-page'><main>{PARTS}</main></div><div class=comments><article><p>A reader, who is cross, says so.</p></article></div>",
    f"<article><div class=post-header><h1>{LINES[0]}</h1></div><p>{LINES[1]}</p><svg viewBox='0 0 1 1'/><p>{LINES[2]}</p></article>",
    f"<article><h1>{LINES[0]}</h1><p>{LINES[1]}<svg><text>icon</text></svg></p><p data-t=it's>{LINES[2]}</p></article><p class=ad>it's</p>",
])
def test_articles_inside_containers_with_misleading_names(page):
    assert main_text(f"<html><body>{page}</body></html>").split("\n\n") == LINES


def test_formulas_stay_in_their_sentence():
    formula = "<math><mrow><mi>a</mi><mo>+</mo><mn>1</mn></mrow></math>"
    assert main_text(f"<article><p>Here {formula} is the sum, as said before.</p></article>") == "Here a+1 is the sum, as said before."


@pytest.mark.parametrize("broken", ["<a b=\">\"", "<a b='", "<a ", "<p title=\"x>", "<", "<b><i>x", "<!-- ", "</p", "<a b=\"' c='\" "])
def test_broken_markup_takes_little_time(broken):
    start = time.process_time()
    main_text(f"<article>{PARTS}</article>" + broken * (1_000_000 // len(broken)))
    assert time.process_time() - start < 10


def test_deep_nesting():
    start = time.process_time()
    depth = 4000
    page = "".join(f"<div>level {i}, and so on." for i in range(depth)) + "</div>" * depth
    assert main_text(page).count("level") == depth
    assert time.process_time() - start < 2
