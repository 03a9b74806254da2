"""The main text of pages: the parser on odd markup, the network on pages that it has not seen."""

import numpy as np
import pytest

from repograph.llm import main_text as M

# Made up for the test.
PROSE = "The river rose again last night, and the lower road is closed. Nobody was hurt."
OTHER_LAYOUT = f"""<html><head><title>River</title><style>p > b {{}}</style></head><body class=home>
<div class="site-header"><p>The Valley Post</p></div><ul class="menu"><li><a href="/">Home</a><li><a href="/w">Weather</a></ul>
<div class="cookie-notice"><p>We use cookies to improve this site.</p><button>Accept</button></div>
<div class="post-content"><h1>River &amp; road</h1><p>{PROSE}<p>{PROSE.replace(" ", "  &nbsp;")} It&#39;s <b>raining</b>.</p>
<div class="advert"><p>Buy boots.</p></div><p>{PROSE}</p></div>
<form action="/s"><label>Search</label><input name=q></form>
<div class="comments"><div class="comment"><p>My cellar is full of water, what now?</p></div><div class="comment"><p>Same here.</p></div></div>
<div class="footer">&copy; The Valley Post</div></body></html>"""


@pytest.fixture(scope="module")
def labeller(spark, data_dir):
    return M.train_extractor(spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet"))


def test_blocks_of_odd_markup():
    def texts(html):
        return [block.text for block in M.page_blocks(html)]

    assert texts("") == [] and texts("plain  \n text") == ["plain text"]
    assert texts("<p>a<b>b</b> c<br>d<p>e") == ["ab c d", "e"]
    assert texts("<!-- <p>x</p> --><script>'</p>'</script><p title='a > b'>1 < 2 &lt;3&amp;</p>") == ["1 < 2 <3&"]
    assert texts("<head><title>t</title></head><p>x</p></div></p><foo") == ["x"]
    assert texts('<p class="open>x</p><p>y</p>') == ["x", "y"]
    assert texts("<head><title>t<p>x") == ["x"]
    assert texts("<script>never closed <p>x</p>") == []
    assert texts("<ul><li>a<li>b</ul>c") == ["a", "b", "c"]
    assert len(texts("<div>" * 20_000 + "x" + "<p>y" * 20_000)) == 20_001


def test_articles_of_unseen_layouts(labeller):
    random = np.random.default_rng(99)
    pages = [M.composed_page(random, [PROSE, "Some other text of a page", "Title"]) for _ in range(400)]
    found = labeller.label(M.Features().read([blocks for blocks, _ in pages]))
    assert np.mean(found == np.array([kept for _, labels in pages for kept in labels])) > 0.98


def test_labels_do_not_depend_on_the_other_pages(labeller):
    random = np.random.default_rng(5)
    pages = [M.composed_page(random, [PROSE, "Title"])[0] for _ in range(40)]
    together = labeller.label(M.Features().read(pages))
    alone = np.concatenate([labeller.label(M.Features().read([page]), cells=1) for page in pages])
    assert (together == alone).all()


def test_pages_of_a_table(spark, data_dir, labeller):
    pages = spark.read.parquet(f"{data_dir}/odd/pages.parquet")
    rows = {row.page_id: row for row in M.extract_main_text(pages, labeller).collect()}
    for page in pages.limit(100).collect():
        blocks = M.page_blocks(page.html or "")
        want = "\n".join(block.text for block in blocks if "<article" in block.around)
        assert rows[page.page_id].text == want and rows[page.page_id].n_chars == len(want)


def test_other_layouts_and_odd_rows(spark, labeller):
    rows = [(1, OTHER_LAYOUT), (1, OTHER_LAYOUT), (2, None), (3, ""), (None, "<nav>"), (4, "<article>" + f"<p>{PROSE}</p>" * 30_000)]
    frame = spark.createDataFrame([(page_id, "u", html, "x") for page_id, html in rows], "page_id long, url string, html string, text string")
    got = {row.page_id: row.text for row in M.extract_main_text(frame, labeller).collect()}
    assert got[1] == "\n".join(["River & road", PROSE, PROSE + " It's raining.", PROSE])
    assert got[2] == got[3] == got[None] == "" and got[4] == "\n".join([PROSE] * 30_000)
    assert M.extract_main_text(frame.limit(0), M.train_extractor(frame.limit(0))).collect() == []
