"""Main text of made-up pages, and vector search against a full comparison."""

import math
import random

from cyclelife.llm import main_text, vector_search


def test_main_text_leaves_the_rest_of_the_page_out(spark):
    # The pages are made up for the test.
    article = "<article><h1>A &amp; B</h1><p><b>First   line,<br>second.<p>Short.</p><ul><li>x</li><li>y</li></ul></article>"
    around = ("<html><head><title>t</title><script>var t='</p>';</script></head><body><nav><a href=/>Home</a></nav>"
              "<div class='ad'>Buy this now, it is very long and cheap.</div>{}<div class=comments><p>Nice one</p></div>"
              "<form>Name</form><footer>&copy; us</footer></body></html>")
    want = "A & B\nFirst line, second.\nShort.\nx\ny"
    rows = [(1, "u", around.format(article)), (2, "u", None), (3, "u", ""), (4, "u", "plain text"),
            (5, "u", around.format(article.replace("article", "div"))), (6, "u", "<p>" * 5000 + "deep"), (7, "u", "<a b='c")]
    found = {r["page_id"]: r for r in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1]["text"] == found[5]["text"] == want
    assert found[1]["n_chars"] == len(want)
    assert [found[i]["text"] for i in (2, 3, 4, 6)] == ["", "", "plain text", "deep"]


def test_main_text_of_pages_without_telling_names():
    # The page is made up for the test.
    long = [f"<p>{' '.join(f'word{i}{n}' for n in range(60))}.</p>" for i in range(8)]
    links = "<ul>" + "".join(f"<li><a href=/{i}>Another story {i}</a></li>" for i in range(12)) + "</ul>"
    page = (f"<body><div><div>{links}</div><div><h1>Title</h1><div>{''.join(long[:4])}<p>Short.</p>{links}</div></div>"
            f"<div><span>By us</span></div></div><div>{''.join(long[4:])}</div><div>{links}</div></body>")
    want = [p[3:-4] for p in long]
    assert main_text.main_text(page).split("\n") == ["Title", *want[:4], "Short.", *want[4:]]


def test_main_text_in_wrappers_with_misleading_names():
    # The pages are made up for the test.
    lines = ["Title", *(" ".join(f"word{i}{n}" for n in range(40)) + "." for i in range(4))]
    text = f"<h1>{lines[0]}</h1>" + "".join(f"<p>{line}</p>" for line in lines[1:])
    side = "<div class=sidebar><p>Read this as well, it is new.</p></div>"
    comments = "<div id=comments>" + "<p>I have a lot to say about that.</p>" * 60 + "</div>"
    for page in (
        "<div class='content has-sidebar'>{}</div>", "<div class='layout no-sidebar'>{}</div>",
        "<div class='site nav-fixed'>{}</div>", "<form action=/>{}<input name=q></form>",
        "<form><div class='widget'><article>{}</article></div></form>",
    ):
        for rest in ("", side, comments, side + comments):
            assert main_text.main_text(f"<body>{page.format(text)}{rest}</body>").split("\n") == lines, (page, rest)
            assert main_text.main_text(f"<body>{page.format(text + rest)}</body>").split("\n") == lines, (page, rest)
    assert main_text.main_text("<body><form><h1>Log in</h1>Name <input></form></body>") == ""


def test_main_text_after_unclosed_elements_and_without_nested_comments():
    # The pages are made up for the test.
    page = "<body><article><h1>Title</h1>{}<p>First line.</p><p>Second <b>line</b>.</p></article></body>"
    for extra in ("<span class=share>Share", "<p><span class=share>Share <i>it</i></p>", "<span class=ad><div>Buy</div></span>",
                  "<article class=comment><p>Well said, all of it.</p></article>"):
        assert main_text.main_text(page.format(extra)) == "Title\nFirst line.\nSecond line.", extra


def test_top_k_equals_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 50)
    monkeypatch.setattr(vector_search, "PROBES", 20)
    draw = random.Random(3)
    vectors = {i: [draw.gauss(0, 1) * (1 + i % 7) for _ in range(3)] for i in range(300)}
    vectors |= {i: [1.0, 2.0, 3.0] for i in range(300, 340)} | {340: [0.0, 0.0, 0.0]}
    odd = [(400, None), (401, [1.0, None, 2.0]), (402, [float("nan"), 1.0, 1.0]), (403, [float("inf"), 1.0, 1.0])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    found = {tuple(r) for r in vector_search.top_k(table, "vec_id % 20 = 0").collect()}
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    want = set()
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])}
    assert found == want
    assert vector_search.top_k(table.where("false"), "true").count() == 0
