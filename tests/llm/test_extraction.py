import html
import random
import re

from reliefcast.llm.extraction import PageLines, common_lines, main_text, page_texts


def length(one, other):
    """Length of a longest common subsequence, cell by cell."""
    row = [0] * (len(other) + 1)
    for x in one:
        new = [0]
        for j, y in enumerate(other):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[-1]))
        row = new
    return row[-1]


def test_common_lines_equal_the_plain_table():
    draw = random.Random(5)
    for size in [0, 1, 2, 5, 12, 40] * 60:
        one, other = ([draw.randrange(6) for _ in range(draw.randrange(size + 1))] for _ in range(2))
        found = common_lines(one, other)
        rest = iter(other)
        assert found == sorted(set(found)) and len(found) == length(one, other)
        assert all(one[i] in rest for i in found)


def text(page):
    return [line for line, _ in PageLines(page).lines]


def test_lines_of_a_page():
    # Made-up markup, some of it broken.
    assert text("<p>a &amp; b&nbsp;&lt;<br>c<p>d</p> e <b>f</b>g") == ["a & b < c", "d", "e fg"]
    assert text("<nav><p>x</nav><div class='big ad-top'>y<div>z</div></div><form>q</form>r") == ["r"]
    assert text("<ul><li class=ad>x<li>y</ul><table><tr><td>1<td>2<tr><td>3</table>") == ["y", "1", "2", "3"]
    assert text("<header>x</header><article><header><h1>t</h1></header>y<article>comment</article></article>") == ["t", "y"]
    assert text("<script>var t = '</p>';</script><style>p{}</style><!-- c -->a<title>t</title>") == ["a"]
    assert text("<p>cut in a ta<p class='x") == ["cut in a ta"]
    assert text("</div></p>") == text("") == text("<html><body>  </body>") == []
    assert PageLines("<h1>a</h1><main>b</main>c").lines == [("a", False), ("b", True), ("c", False)]
    assert len(text("<div>" * 5000 + "x" + "<p>y" * 5000)) == 5001


SCHEMA = "page_id long, url string, html string, host string, text string"


def extracted(spark, pages, **how):
    rows = spark.createDataFrame([(i, url, page, "clash", "clash") for i, (url, page) in enumerate(pages)], SCHEMA)
    return {r.page_id: r.text for r in main_text(rows.repartition(3), **how).collect()}


def test_lines_shared_with_the_nearest_page_go(spark):
    def page(*lines):
        return "".join(f"<div>{line}</div>" for line in lines)

    story = [f"Story number {i} has {i * 7} words of its own." for i in range(6)]
    pages = [
        ("http://a.org/news/1", page("Home", "News", story[0], "Imprint")),
        ("http://a.org/news/2?x=1#top", page("Home", "News", story[1], "Read on", "Imprint")),
        ("http://A.org/shop/1", page("Home", "Shop", story[2], "Imprint")),
        ("http://a.org/shop/2", page("Home", "Shop", story[3], "Imprint")),
        ("http://b.org/news/1", page("Home", story[4])),  # alone in its host
        (None, page("Home", story[5])), (None, page("Home")), ("http://a.org/none", None), ("no url", ""),
        ("http://c.org/1", page("Top", story[0], story[1])), ("http://c.org/2", page("Top", story[0], story[1])),  # copies
        ("http://d.org/1", f"<div>Slogan</div><article><p>{story[0]}</p></article>"),
        ("http://d.org/2", f"<div>Slogan</div><article><p>{story[0]}</p><p>More.</p></article><div>Its own</div>"),
    ]
    found = extracted(spark, pages)
    assert [found[i] for i in range(4)] == [story[0], f"{story[1]}\nRead on", story[2], story[3]]
    assert found[4] == f"Home\n{story[4]}" and found[5] == f"Home\n{story[5]}" and found[6] == "Home"
    assert found[7] == found[8] == ""
    assert found[9] == found[10] == f"Top\n{story[0]}\n{story[1]}"
    assert found[11] == story[0] and found[12] == f"{story[0]}\nMore.\nIts own"


def test_no_pages(spark):
    assert main_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_the_pages_table(spark, data_dir):
    pages = {r.page_id: r for r in spark.read.parquet(f"{data_dir}/pages.parquet").collect()}
    found = page_texts(spark, data_dir).collect()
    assert len(found) == len(pages)
    for r in found:
        inside = re.search("<article>(.*?)</article>", pages[r.page_id].html, re.S)[1]
        blocks = [" ".join(html.unescape(re.sub("</?b>", "", b)).split()) for b in re.split("</?(?:p|h1|br)>", inside)]
        assert r.text == "\n".join(filter(None, blocks)) and r.n_chars == len(r.text) and r.url == pages[r.page_id].url
