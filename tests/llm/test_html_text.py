from __future__ import annotations

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerline.llm.html_text import deduce_templates, extract_text, main_text, nest, page_tokens

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{margin:0}</style><script>var t="</p>";</script></head>
<body class="with-sidebar"><header><p>Site</p></header><nav><ul><li><a href="/a">A</a></li></ul></nav><!-- x > y -->
<div class="ad top">Buy</div><article><h1>Tom &amp; Ann</h1><p><b>One  two
three.<br><p>Four <i>fi</i>ve &lt;six&gt; &eacute;&nbsp;7.</p><div id="comments"><p>First!</p></div></article>
<aside>Side</aside><form>Name <input name="n"></form><footer>&copy; me</footer></body></html>"""


def test_the_article_is_kept_and_all_else_goes():
    assert main_text(PAGE) == "Tom & Ann\nOne two three.\nFour five <six> é 7."


# Made-up broken markup.
@pytest.mark.parametrize("page,text", [
    ("", ""), ("just text", "just text"), ("<p>a<p>b</div>c", "a\nb\nc"), ("a < b <i>c", "a < b c"),
    ("<div>a<span title='>'>b</span></div", "ab"), ("<p>a<!-- never ends <p>b", "a"), ("<p>a<script>b", "a"),
    ("<p>a</p><a href=\"x", "a"), ("<ul><li>x<li>y</ul>z", "x\ny\nz"), ("<a " * 50_000, ""),
])
def test_broken_pages(page, text):
    assert main_text(page) == text


STORY = "<p>" + "The story goes on. " * 20 + "</p>"
STORY_TEXT = ("The story goes on. " * 20).strip()


# Made-up pages whose names and elements mislead.
@pytest.mark.parametrize("page,text", [
    ('<article><h1>T</h1><h2 id="related-work">Related</h2><p>a</p><h2 id="notice-period">Notice</h2><p>b</p>'
     '<section id="social-history"><p>c</p></section></article>', "T\nRelated\na\nNotice\nb\nc"),
    (f'<div class="nav-open page"><nav>Menu</nav>{STORY}</div>', STORY_TEXT),
    (f'<body><form id="aspnetForm"><div class="site-nav">Menu</div><h1>T</h1>{STORY}<div class="ad-slot">Buy</div>'
     '<form>Mail</form></form></body>', f"T\n{STORY_TEXT}"),
    ('<p>a <svg class="icon"/> b <svg><title>x</title></svg> c</p><p>d</p>', "a b c\nd"),
    (f'<div><h1>T</h1>{STORY}</div><article><p>Read this too</p></article>', f"T\n{STORY_TEXT}\nRead this too"),
    (f'<h1>T</h1><p>Short.</p><div class="comment-list"><article>{STORY}</article></div>', "T\nShort."),
    (f'<h1>T</h1><p>Short.</p><div class="sidebar">{STORY}</div>', "T\nShort."),
    (f'<div class="modal"><article><p>Short.</p></article>{STORY}</div>', f"Short.\n{STORY_TEXT}"),
])
def test_names_do_not_hide_the_text(page, text):
    assert main_text(page) == text


def shop_page(number: int) -> str:
    links = " ".join(f'<a href="/{number}/{n}">item {number * n}</a>' for n in range(4))
    return (f"<body><div>Welcome to our shop</div><div class=x>{links}</div><div class=y><p>Text of page {number}</p>"
            f"<p>{'Shared paragraph' if number % 3 == 0 else number}</p></div><div>Call us: 555</div></body>")


def test_templates_of_a_host_are_removed(spark):
    rows = [(n, f"http://Shop.example:80/{n}", shop_page(n), n) for n in range(30)]
    rows += [(n, f"http://small{n}.example/", shop_page(n), None) for n in range(30, 33)]
    rows += [(90, None, shop_page(3), 1), (91, "", None, 1), (91, "http://shop.example/", "", 1), (None, None, None, 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host long")
    found = sorted(map(tuple, extract_text(pages).collect()), key=str)
    expected = []
    for page_id, url, html, _ in rows:
        text = main_text(html or "")
        if page_id is not None and page_id < 30:
            text = f"Text of page {page_id}\n{'Shared paragraph' if page_id % 3 == 0 else page_id}"
        expected.append((page_id, url, text, len(text)))
    assert found == sorted(expected, key=str)
    assert extract_text(pages.limit(0)).count() == 0


def test_copies_of_an_article_are_no_template(spark):
    article = "<article><h1>Long read</h1><p>First part.</p><p>Second part.</p></article>"
    rows = [(n, f"http://copies.example/{n}", f"<body><div>Visit {n}</div>{article}</body>") for n in range(12)]
    rows += [(50, "http://again.example/", f"<body>{article}</body>")] * 12
    # Copies beside as many other pages, with a tag path that those lack.
    rows += [(n, f"http://shop.example/{n}", shop_page(n)) for n in range(100, 115)]
    rows += [(n, f"http://shop.example/{n}", f"<body>{article}</body>") for n in range(115, 135)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == len(rows)
    for row in found:
        if 100 <= row.page_id < 115:
            assert row.text.startswith(f"Text of page {row.page_id}\n")
        else:
            assert row.text == "Long read\nFirst part.\nSecond part."


def nested_by_definition(tokens: list[int], classes: dict[int, int]) -> tuple[dict, list]:
    """Members and slots of a page by comparing each run of a class with all others."""
    runs, ranks = [], {}
    for number in set(classes.values()):
        places = [p for p, value in enumerate(tokens) if classes.get(value) == number]
        size = len({tokens[p] for p in places})
        if places and len(places) % size == 0 and all(
                tokens[p] == tokens[places[n % size]] for n, p in enumerate(places)):
            ranks |= {tokens[p]: rank for rank, p in enumerate(places[:size])}
            runs += [(places[n:n + size], number) for n in range(0, len(places), size)]
    nested: list = []
    slots: dict = {}

    def slot(place: int) -> tuple:
        holding = [(run[0], number, sum(p <= place for p in run)) for run, number in nested if run[0] < place <= run[-1]]
        return max(holding)[1:] if holding else (None, 0)

    for run, number in sorted(runs):
        apart = all(not any(run[0] < p < run[-1] for p in other) for other, _ in nested)
        slots.setdefault(number, set()).add(slot(run[0]) if apart else "crossing")
        nested += [(run, number)] if apart else []
    members = {}
    for value in set(tokens) & classes.keys():
        around = slots.get(classes[value], set()) if value in ranks else set()
        members[value] = ranks.get(value), next(iter(around)) if len(around) == 1 and "crossing" not in around else None
    return members, [slot(place) for place in range(len(tokens))]


@given(st.lists(st.integers(0, 8), max_size=14), st.dictionaries(st.integers(0, 8), st.integers(1, 3)))
def test_classes_nest_as_defined(tokens, classes):
    found = nest(tokens, classes)
    members, slots = nested_by_definition(tokens, classes)
    same = dict(zip(found.slots, slots))
    assert [same[slot] for slot in found.slots] == slots and len(same) == len(set(slots))
    assert {value: (rank, same.get(around)) for value, (rank, around) in found.members.items()} == members


def test_templates_are_those_of_all_pages_compared(spark):
    draw, pages = random.Random(2), []
    for n in range(24):
        offers = "".join(f"<li>Only today<p>{draw.random()}</p></li>" for _ in range(draw.randrange(1, 5)))
        swapped = draw.sample(["<h3>Early</h3>", "<h3>Late</h3>"], 2)
        pages.append(f"<body><div>Welcome</div><ul>{offers}</ul>{swapped[0]}<p>Text {n}</p>{swapped[1]}<div>Bye</div>"
                     + "<p>Rare</p>" * (n < 5) + "</body>")
    rows = [(1, n, page) for n, page in enumerate(pages)]
    (found,) = deduce_templates(spark.createDataFrame(rows, "host long, page long, html string")).collect()

    tokens = [page_tokens(page) for page in pages]
    vectors = {value: tuple(page.count(value) for page, _ in tokens) for page, _ in tokens for value in page}
    texts = {page[place]: block.text for page, blocks in tokens for place, block in blocks.items()}
    wide = {value: vector for value, vector in vectors.items() if sum(map(bool, vector)) >= 12}
    framed = {vector for value, vector in wide.items() if value not in texts}
    classes = {value: vector for value, vector in wide.items() if vector in framed}
    groups = {}
    for value, number in zip(found.tokens, found.classes):
        groups.setdefault(number, set()).add(value)
    assert sorted(map(sorted, groups.values())) == sorted(
        sorted(value for value in classes if classes[value] == vector) for vector in set(classes.values()))
    lying = [nested_by_definition(page, classes)[0] for page, _ in tokens]
    fixed = {value for value in classes.keys() & texts.keys()
             if len(places := {page[value] for page in lying if value in page}) == 1 and None not in places.pop()}
    assert set(found.left_out) == fixed
    # Headings that change places are content.
    assert {texts[value] for value in fixed} == {"Welcome", "Only today", "Bye"}
