import pytest

from cartlane.llm.main_text import extract_main_text, main_text

#: Made-up article text.
LONG = "The house on the hill was built by a family of masons, and it has been in the hands of their children for as long as anyone can say."
SHORT = "So it stood."

PAGE = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<header><h1>Site name</h1></header><nav><ul><li><a href="/a">A</a></li><li><a href="/b">B</a></li></ul></nav><!-- x > y -->
<div class="cookie-notice">{LONG}</div><div class='ad'>Buy now.</div>
<article><h1>A &amp; B</h1><p>{LONG}<br>More
  text.<p><b>{SHORT}</b> &#233;&nbsp;<i>t</i>wo<p>{LONG}<div class="related"><a href="/c">Next</a></div>
<form>Name <input title=">"> <textarea>no</textarea></form></article>
<aside>{LONG}</aside><div id="comments"><p>{LONG}</p></div><footer>&copy; {LONG}</footer></body></html>"""


@pytest.mark.parametrize("html, text", [
    (PAGE, f"A & B\n{LONG} More text.\n{SHORT} é two\n{LONG}"),
    (f"<div><p>{LONG}</p><p>{SHORT}</p><ul><li><a href=x>{LONG}</a></li></ul></div>", f"{LONG}\n{SHORT}"),
    (f"{LONG}<script>never closed <p>{LONG}", LONG),
    (f"<nav>{'<div>' * 150}Menu</nav><p>{LONG}</p>", LONG),
    ("<p>Hi.</p>", "Hi."),
    # The article in a plain element, and a reader's comment in an article of its own.
    (f"<div><p>{LONG}</p><p>{SHORT}</p></div><article class='comment'><p>{LONG} I agree.</p></article>", f"{LONG}\n{SHORT}"),
    (f'<div class="content with-sidebar"><p>{LONG}</p></div><div class="sidebar-left"><p>{LONG}</p></div>', LONG),
    (f'<article><section id="search-methods"><p>{LONG}</p></section></article>', LONG),
    (f"<article><p>{LONG}</p><div class=ad><p>Buy</p><p>now</p></div><p>{SHORT}</p><p>Yes.</p><div class=ad>Buy</div></article>", f"{LONG}\n{SHORT}\nYes."),
    (f"<article><p>{LONG}</p><p><a href=x>{LONG}</a> So.</p><p>{LONG}</p></article>", f"{LONG}\n{LONG} So.\n{LONG}"),
    (f"<article><p>{LONG}</p><ul><li><a href=x>More of this</a><li><a href=y>And this</a></ul></article>", LONG),
    ("a < b <!-- open", "a < b"),
    ("<nav>x</nav>", ""),
    ("", ""),
])
def test_main_text(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("text", [
    "Дом на холме построила семья каменщиков, и с тех пор он переходит от родителей к детям. " * 3,
    "山上的房子是由一个石匠家庭建造的，从那时起一直由他们的孩子居住。" * 8,
])
def test_long_text_in_other_languages(text):
    """Made-up text without known stop words is kept; on a page that has some, it is a list."""
    text = text.strip()
    menu = f"<div><a href=x>{text}</a></div><nav>{LONG}</nav>"
    assert main_text(f"{menu}<div><h1>A</h1><p>{text}</p><p>{text}</p></div>") == f"A\n{text}\n{text}"
    assert main_text(f"<p>{LONG}</p><p>{text}</p>") == LONG


def test_long_and_broken_pages_end_soon():
    for html in ("<p" * 200000, "<!--" * 200000, "<a title='" * 100000, "<div>" * 50000 + LONG, f"<p>{LONG}" * 5000):
        main_text(html)


def test_rows(spark):
    rows = [(1, "u", PAGE, "t"), (1, "u", PAGE, "t"), (None, None, None, None), (2, "u", "", "t")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert [(r.page_id, r.url, r.text, r.n_chars) for r in found] == [(i, u, main_text(h or ""), len(main_text(h or ""))) for i, u, h, _ in rows]
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
