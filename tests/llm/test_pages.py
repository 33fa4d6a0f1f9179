"""Main-text extraction: messages against enumeration, and pages of unseen layouts (made up for the tests)."""

import itertools
import math

import pytest

from chargelens.llm import page_text

LINE = "Words of a long sentence that goes on for quite a while, and then ends."


def test_messages_give_exact_probabilities():
    parents, own, agree = [-1, 0, 0, 1, 1], [0.3, -1.0, 2.0, 0.5, -0.2], (-1.5, -0.7, 0.9)
    weight = {}
    for labels in itertools.product((0, 1), repeat=5):
        log = sum(o * y for o, y in zip(own, labels))
        log += sum({(0, 0): 0, (0, 1): agree[0], (1, 0): agree[1], (1, 1): agree[2]}[labels[p], y] for p, y in zip(parents[1:], labels[1:]))
        weight[labels] = math.exp(log)
    chance, _ = page_text.content_chances(parents, own, agree)
    for i, p in enumerate(chance):
        assert p == pytest.approx(sum(x for labels, x in weight.items() if labels[i]) / sum(weight.values()))


@pytest.mark.parametrize("html, expected", [
    (f"<div class='top-nav'><a>Home</a></div><div class='article-body'><p>{LINE}\n  {LINE}<p>A &amp; B<br>C</div><div class='user-comments'><p>{LINE}</p></div>", [f"{LINE} {LINE}", "A & B C"]),
    (f"<body><aside>{LINE}</aside><main><h1>T</h1><p>{LINE}</p><form><p>{LINE}</p></form></main><script>var a='<p>x</p>'</script>", ["T", LINE]),
    (f"<html><head><title>T</title><meta charset='utf-8'><style>p {{}}</style><body><article><p>{LINE}</p></article></body></html>", [LINE]),
    (f"<head>\n<title>T</title>\n<article><p>{LINE}</p></article>", [LINE]),
    (f"<article><p>{LINE}</p><input list='x'><datalist id='x'><option>One<option>Two</datalist><p>{LINE}</p></article>", [LINE, LINE]),
    (f"<article><p>{LINE} Let <math><mi>x</mi><annotation>x</annotation></math> be.</p></article>", [f"{LINE} Let x be."]),
    (f"<article><div><button>Press</div><p>{LINE}</p></article>", [LINE]),
    (f"<article><svg><g><path></svg><p>{LINE}</p></article>", [LINE]),
    ("no tags at all", ["no tags at all"]), ("", []), (None, []), ("<p><p></div></p>", []),
])
def test_layouts(html, expected):
    assert page_text.main_text(html, page_text.learn_weights()) == "\n\n".join(expected)


def test_elements_without_end_tags_stand_side_by_side():
    html = "<select><optgroup><option>One<option>Two</select><ul><li>a<li>b</ul><dl><dt>c<dd>d<dt>e</dl><table><thead><tr><th>f<th>g<tbody><tr><td>h<td>i</table><p>j<p>k"
    tree = page_text.PageTree(html)
    assert [(tree.nodes[node].tag, text) for node, text in tree.texts] == list(zip(["li", "li", "dt", "dd", "dt", "th", "th", "td", "td", "p", "p"], "abcdefghijk"))
    cells = [tree.nodes[node] for node, text in tree.texts if text in "fh"]
    assert [tree.nodes[tree.nodes[cell.parent].parent].tag for cell in cells] == ["thead", "tbody"]


def test_each_page_gives_a_row(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (2, "u", f"<article><p>{LINE}</p></article>", "y"), (2, "u", "", "z")], "page_id long, url string, html string, text string")
    assert sorted((r.page_id, r.text) for r in page_text.extract_main_text(pages).collect()) == [(1, ""), (2, ""), (2, LINE)]
    assert page_text.extract_main_text(pages.limit(0)).count() == 0
