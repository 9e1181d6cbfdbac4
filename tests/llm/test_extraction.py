"""Test main text extraction on synthetic HTML pages, including intentionally malformed ones."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from receiptflow.llm.extraction import (
    find_max_subarray,
    extract_main_text,
    fit_weights,
    html_to_main_text,
)
from tests.compare import assert_same_rows
from tests.llm.made_up import generate_text, table, with_conflicting_columns

LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}?a>b">Link {n}</a>' for n in range(6)) + "</ul>"
)
# Page templates. BODY is a placeholder for the article's blocks, and NOISE for boilerplate text.
LAYOUTS = {
    "semantic": f"""<!DOCTYPE html><head><title>NOISE</title><script>a="</p>NOISE"</script></head>
        <header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>BODY
        <footer>NOISE</footer></article><section><p>NOISE</section></main><aside>NOISE</aside>""",
    "classes": """<body class=nav-open><div id=header>NOISE</div><div class="cookie-notice">NOISE
        </div><div class="page has-sidebar"><div>BODY</div><div class='sidebar'><p>NOISE</div></div>
        <div id="comments"><article><p>NOISE NOISE NOISE</article></div><form>NOISE</form>""",
    "bare": f"""<div><div>{LINKS}</div><div>Sign in</div></div><div><div>BODY</div></div>
        <div><div>{LINKS}</div></div><div><span>All rights reserved</span></div><!-- <p>NOISE""",
    "nameless": f"""<div><p>NOISE</p></div><div><div>BODY</div><div><h3>Responses</h3>
        {"<div><b>A reader</b><p>NOISE</p></div>" * 9}</div></div><div><p>NOISE NOISE</p></div>""",
    "many articles": "<article>BODY<article>NOISE</article></article><article><p>NOISE</article>",
    "table": f"<table><tr><td>{LINKS}<td>BODY<td>{LINKS}</table><div hidden><p>NOISE</div>",
    "wrapped in a form": "<form><div>NOISE</div><div role='main'>BODY</div><p>NOISE</form>",
    "named after its sidebar": """<div class="page sidebar-right"><div>BODY</div>
        <div class="sidebar-right"><h1>More</h1><p>NOISE</div></div>""",
    "headline in the sidebar": "<div class=sidebar><h1>More</h1><p>NOISE</div><div>BODY</div>",
    "teaser first": "<article><h2><a href=x>Other</a></h2><p>NOISE</article><article>BODY",
    "only comments are articles": f"<div>BODY</div><div>{'<article><p>NOISE</article>' * 3}</div>",
    "comments in main": f"<main><div>BODY</div><div>{'<div><p>NOISE</div>' * 3}</div></main>",
    "menus in main": f"<main><div>{LINKS}</div>BODY<div>{LINKS}</div></main>",
}
# Article structures. Each @N is a placeholder for a block of N words.
ARTICLE_TEMPLATES = {
    "ends in a list": "<h1>@5</h1><p>@60</p><ul><li>@8</li><li>@6</li></ul>",
    "ends in a quotation": "<h1>@5</h1><p>@60</p><blockquote><p>@12</p></blockquote>",
    "ends in a table": "<h1>@5</h1><p>@60</p><table><tr><td>@3</td><td>@2</td></tr></table>",
    "sections": "<h1>@5</h1><p>@30" + "<section><h2>@3</h2><p>@50</p></section>" * 2,
    "wrapped paragraphs": "<h1>@5</h1><div id=p1><p>@50</div><div id=p2><p>@40</div>",
    "lead and body": "<h1>@5</h1><p>@40</p><div><p>@50</p><p>@45</p></div>",
}


def article(seed):
    blocks = [
        " ".join(generate_text((seed, size), size).split())
        for size in (4, 60, 2, 35, 1)
    ]
    html = f"<h1>{blocks[0]}</h1>\n" + "".join(
        f"<p>{block}</p>\n" for block in blocks[1:]
    )
    return html, "\n\n".join(blocks)


def render_page(layout, body):
    return layout.replace("BODY", body).replace("NOISE", generate_text("noise", 30))


@pytest.fixture(scope="module")
def weights(spark):
    pages = [
        (n, "url", render_page(LAYOUTS["semantic"], article(n)[0])) for n in range(40)
    ]
    return fit_weights(table(spark, "pages", pages))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_max_subarray_matches_brute_force(scores):
    start, end = find_max_subarray(scores)
    sums = [sum(scores[a:b]) for b in range(len(scores) + 1) for a in range(b + 1)]
    assert sum(scores[start:end]) == max(sums)


def test_weights_are_positive_for_words_only(weights):
    assert weights and all(
        (weight > 0) == is_word for (is_word, *_), weight in weights.items()
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_from_unseen_pages(weights, layout):
    body, expected = article(layout)
    assert html_to_main_text(render_page(LAYOUTS[layout], body), weights) == expected
    assert html_to_main_text(render_page(LAYOUTS[layout], body), {}) == expected


@pytest.mark.parametrize("shape", ARTICLE_TEMPLATES)
def test_extracts_full_article_for_every_template(weights, shape):
    def make_block(size):
        return " ".join(generate_text(size, int(size)).split())

    body = re.sub(
        "@([0-9]+)", lambda match: make_block(match[1]), ARTICLE_TEMPLATES[shape]
    )
    expected = "\n\n".join(
        map(make_block, re.findall("@([0-9]+)", ARTICLE_TEMPLATES[shape]))
    )
    actual = {
        name: html_to_main_text(render_page(layout, body), weights)
        for name, layout in LAYOUTS.items()
    }
    assert actual == dict.fromkeys(LAYOUTS, expected)


def test_weights_fitted_on_labelled_pages_apply_to_unlabelled_pages(spark):
    content = "<div>two words</div>" * 9
    boilerplate = f"<center><pre>{generate_text(1, 30)}</pre></center>"
    labelled_pages = [
        (n, None, f"<article>{content}</article>{boilerplate}") for n in range(60)
    ]
    fitted_weights = fit_weights(table(spark, "pages", labelled_pages))
    assert html_to_main_text(content + boilerplate, {}) == " ".join(
        generate_text(1, 30).split()
    )
    assert html_to_main_text(content + boilerplate, fitted_weights) == "\n\n".join(
        ["two words"] * 9
    )


def test_ground_truth_text_overrides_semantic_markup(spark):
    html = "<main><h2>Filed under news</h2><div><p>The real text.</p></div></main>"
    pages_df = table(spark, "pages", [(n, "The real text.", html) for n in range(60)])
    assert (
        html_to_main_text(html, fit_weights(pages_df))
        == "Filed under news\n\nThe real text."
    )
    labelled_df = pages_df.withColumnRenamed("url", "wanted")
    assert (
        html_to_main_text(html, fit_weights(labelled_df, "wanted")) == "The real text."
    )


def test_includes_separate_headline_and_div_paragraphs(weights):
    body, expected = article("divs")
    body = body.replace("p>", "div>").replace("</h1>", "</h1><div>") + "</div>"
    assert (
        html_to_main_text(render_page(LAYOUTS["nameless"], body), weights) == expected
    )


def test_decodes_entities_and_removes_embedded_boilerplate(weights):
    html = f"""<ARTICLE><header><h1> A &amp;amp; B&#x21; </h1></header><p><b>bo</b>ld<br>next
        line&nbsp;<a href=x>link</a><p>1 < 2 &lt;p&gt;<style>p{{}}</style><div class="ad">Buy</div>
        <aside>{LINKS * 9}</aside><ul><li>item<li>&eacute;</ul>end</article><a href="cut off"""
    blocks = ["A &amp; B!", "bold next line link", "1 < 2 <p>", "item", "é", "end"]
    assert html_to_main_text(html, weights) == "\n\n".join(blocks)


def test_returns_one_row_per_edge_case_page(spark):
    cases = [
        (None, None, None, ""),
        (1, "a", "", ""),
        (2, "b", f"<nav>{LINKS}</nav>", ""),
    ]
    cases += [(3, "c", "no  markup", "no markup")] * 2 + [
        (3, "d", "<" * 9999, "<" * 9999)
    ]
    cases += [(4, "e", "<div>" * 20_000 + "</i>" * 20_000 + "deep", "deep")]
    cases += [
        (
            5,
            "f",
            "<main>" + "<p>long text" * 30_000,
            "\n\n".join(["long text"] * 30_000),
        )
    ]
    pages_df = with_conflicting_columns(table(spark, "pages", cases)).selectExpr(
        "*", "url AS text"
    )
    actual_df = extract_main_text(pages_df, fit_weights(pages_df))
    assert_same_rows(
        actual_df, [(page_id, url, text) for page_id, url, _, text in cases]
    )
