import html
import math
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fakesift.llm import extraction, queries
from fakesift.llm.kernels import page_text
from fakesift.llm.kernels.page_text import (
    extract_main_text,
    smooth,
    two_means_threshold,
)
from fakesift.sources.frames import create_small_df
from tests.comparing import index_by_key, collect_rows
from tests.llm.corpora import generate_text, read_table_rows, with_conflicting_columns

BLOCKS = [
    "Headline",
    "Yes.",
    generate_text(1, 60),
    "No.",
    generate_text(2, 90),
    generate_text(3, 40),
    "End.",
]
BODY = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
BODY_WITHOUT_H1 = BODY.replace("h1>", "h2>")
LINKS = "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(6))
NOTE = generate_text(4, 14)
READER_COMMENTS = "".join(
    f"<div><b>Reader {i}</b><p>{generate_text(i, 45)}</p></div>" for i in range(5, 9)
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}<aside>{NOTE}</aside></article>"
    f"<section>{READER_COMMENTS}</section></main><footer>{NOTE}</footer>",
    "nested": f"<article>{BODY}{READER_COMMENTS.replace('div', 'article')}</article><article><p>{generate_text(9, 70)}</article>",
    "teasers": f"<div>{BODY}</div><div><article><h2>More</h2><p>{NOTE}</article></div>",
    "labelled": f'<div class="cookie-notice">{generate_text(9, 80)}</div><div id="topNav">{LINKS}</div><div class="post">{BODY}'
    f'<div class="ad">{NOTE}</div></div><div id="comments">{READER_COMMENTS}</div><div class="site-footer">{NOTE}</div>',
    "unlabelled": f"<div><ul>{LINKS}</ul></div><div>{NOTE}</div><div>{BODY}</div><div>{READER_COMMENTS}</div><div>{NOTE}</div>",
    "table": f"<table><tr><td colspan=2>{NOTE}<tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td>{NOTE}</table>",
    "flat": f"<body><div>Site</div><ul>{LINKS}</ul>{BODY}<ul>{LINKS}</ul><div>All rights reserved</div>",
    "wrapped": f'<form><div class="has-sidebar"><div>{BODY}</div><div class="sidebar">{NOTE}</div></div></form>',
    "breaks": f"<div>{LINKS}</div><h1>{BLOCKS[0]}</h1><div>{'<br><br>'.join(BLOCKS[1:])}</div><div>{NOTE}</div>",
    "unclosed": f"<nav>{LINKS.replace('</a></li>', '')}</nav><article><header><h1>{BLOCKS[0]}</h1><p>By us</header>"
    + "".join(f"<p><b>{block}<br>" for block in BLOCKS[1:])
    + f"<form><p>{NOTE}<input></form><div hidden>{NOTE}</div><script>'</p>{NOTE}'</script><!-- {NOTE} -->",
    "wrapped paragraphs": f"<div>{NOTE}</div><div>{BODY.replace('<p>', '<div><p>').replace('</p>', '</p></div>')}</div>"
    f"<div>{READER_COMMENTS}</div><div><p>{NOTE}</p></div>",
    "unlabelled advert": f"<main><div class=a>{BODY}<div class=b>Buy one now</div></div><div>{READER_COMMENTS}</div></main>",
    "flat with remarks": f"<ul>{LINKS}</ul>{BODY}{READER_COMMENTS}<div>{NOTE}</div>",
    "lead outside": f"<div>{NOTE}</div><div>{BODY.replace('</p>', '</p><div>', 1)}</div></div><div>{NOTE}</div>",
    "sections": f"<div>{LINKS}</div><div><h1>{BLOCKS[0]}</h1>"
    + "".join(f"<section><p>{BLOCKS[i]}<p>{BLOCKS[i + 1]}</section>" for i in (1, 3, 5))
    + f"</div><div>{NOTE}</div>",
    "tagged": f'<div>{NOTE}</div><article class="post tag-social">{BODY_WITHOUT_H1}</article>',
    "outweighed": f'<article class="post category-search">{BODY}</article><div id="comments">{READER_COMMENTS * 9}</div>',
    "site headline": f'<header><h1>Site</h1></header><div class="content has-sidebar">{BODY_WITHOUT_H1}</div><p>{NOTE}',
    "form around": f"<form><div>{LINKS}</div><div>{BODY_WITHOUT_H1}</div></form><div>{NOTE}</div>",
    "mislabelled": f'<nav>{LINKS}</nav><div class="sidebar">{BODY_WITHOUT_H1}</div><footer>{NOTE}</footer>',
    "mislabelled wrapper": f'<div class="left-sidebar"><article>{BODY_WITHOUT_H1}</article></div><div>{NOTE}</div>',
    "named section": f"<article>{BODY.replace('<p>End.', '<section id=related-work><p>End.')}</section></article>",
    "formula": f"<div>{BODY.replace('<p>No.</p>', '<div class=math>No.</div>')}</div><div>{NOTE}</div>",
    "marked words": f"<article>{BODY.replace('Yes', '<span class=search-term>Yes</span>')}</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert (
        extract_main_text(LAYOUTS[layout], extraction.SMOOTHING_LINES).split("\n")
        == BLOCKS
    )


@pytest.mark.parametrize("tag", ["article", "main"])
def test_prefers_semantic_tag_unless_other_text_is_much_denser(tag):
    def extract_lines(semantic_blocks: list[str], div_blocks: list[str]) -> list[str]:
        page = f"<{tag}><p>{'<p>'.join(semantic_blocks)}</{tag}><ul>{LINKS}</ul><div><p>{'<p>'.join(div_blocks)}</div>"
        return extract_main_text(page, extraction.SMOOTHING_LINES).split("\n")

    shorter = [generate_text(seed, 60) for seed in range(3)]
    longer = [generate_text(seed, 80) for seed in range(3, 6)]
    assert extract_lines(["Read on", NOTE], longer) == longer
    assert extract_lines(shorter, longer) == shorter


def test_density_threshold_selects_text_on_unlabelled_page(monkeypatch):
    sparse_html = "".join(
        f"<p><b>{i}</b> <i>{generate_text(i, 4)}</i></p>" for i in range(90)
    )
    page = f"<div>{sparse_html}</div><div>{BODY_WITHOUT_H1}</div>"
    assert extract_main_text(page, 1).split("\n") == BLOCKS
    monkeypatch.setattr(page_text, "two_means_threshold", lambda _: -math.inf)
    assert len(extract_main_text(page, 1).split("\n")) == 90
    monkeypatch.setattr(page_text, "two_means_threshold", lambda _: math.inf)
    assert extract_main_text(page, 1) == ""


@pytest.mark.parametrize("seed", range(100))
def test_ratios_smoothing_and_clustering_match_brute_force(seed):
    lengths, tag_counts = (
        np.random.default_rng(seed)
        .integers(1, [[900], [9]], (2, 3 + seed % 20))
        .tolist()
    )
    ratios = [
        math.sqrt(length / n_tags)
        for length, n_tags in zip(lengths, tag_counts, strict=True)
    ]
    kernels = [
        {
            j: math.exp(-((j - i) ** 2) / 2)
            for j in range(len(lengths))
            if abs(j - i) < 4
        }
        for i in range(30)
    ]
    smoothed = [
        sum(kernel[j] * ratios[j] for j in kernel) / sum(kernel.values())
        for kernel in kernels[: len(lengths)]
    ]

    def within_cluster_sse(cutoff: float) -> float:
        clusters = [
            [value for value in smoothed if (value >= cutoff) == is_upper]
            for is_upper in (False, True)
        ]
        return sum(len(cluster) * np.var(cluster) for cluster in clusters if cluster)

    threshold = min(smoothed, key=within_cluster_sse)
    dense_indices = [i for i, value in enumerate(smoothed) if value >= threshold]
    endpoints = [
        i
        for i in dense_indices
        if ratios[i] >= threshold or i == max(dense_indices, key=lengths.__getitem__)
    ]
    page = "".join(
        f"<div>{'<img>' * (n_tags - 1)}{'x' * length}</div>"
        for length, n_tags in zip(lengths, tag_counts, strict=True)
    )
    assert (
        list(map(len, extract_main_text(page, 1).split("\n")))
        == lengths[endpoints[0] : endpoints[-1] + 1]
    )


def test_normalizes_text_within_blocks():
    page = """<article><p> Fish &amp;\n chips&nbsp;cost &#8364;5,
    <a href=x>un</a><noscript><div>x</div></noscript><i>less</i> 1 < 2.</p>
    <ul><li>one<li>two<span class=ad>Buy</span></ul><table><tr><td>a<td>b</table>
    <pre>x\n  <span class=comment>y</span></pre><p><a href=y>All link</a></article>"""
    assert (
        extract_main_text(page, 1)
        == "Fish & chips cost €5, unless 1 < 2.\none\ntwo\na\nb\nx y\nAll link"
    )


def test_smoothing_preserves_constant_and_spreads_peak():
    assert smooth(np.full(2, 7.0), 2) == pytest.approx([7, 7])
    assert smooth(np.eye(15)[7], 1)[6:9] == pytest.approx(
        [0.242, 0.399, 0.242], abs=1e-3
    )


@given(st.lists(st.integers(0, 50), min_size=2, max_size=30).map(np.array))
def test_threshold_minimizes_within_cluster_squared_error(values):
    def within_cluster_sse(threshold):
        clusters = values[values < threshold], values[values >= threshold]
        return sum(len(cluster) * cluster.var() for cluster in clusters if len(cluster))

    assert within_cluster_sse(two_means_threshold(values)) == pytest.approx(
        min(map(within_cluster_sse, values))
    )


@settings(deadline=None, max_examples=500)
@given(st.data())
def test_handles_arbitrary_markup(data):
    tag_names = "p div a b td tr li h1 nav html body article main form script svg span br header".split()
    tags = [
        template.format(name)
        for name in tag_names
        for template in ("<{}>", "</{}>", "<{} class=ad href>", "<{} role=main/>")
    ]
    fragments = st.sampled_from(
        [*tags, "<![x", "<!--", f"&#{'9' * 5_000};", "<?", "text "]
    ) | st.text(max_size=4)
    text = extract_main_text("".join(data.draw(st.lists(fragments, max_size=30))), 1)
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_rows(spark):
    long_page = "<div>" * 5_000 + "<p>word</p>" * 20_000
    rows = [
        (1, None, None),
        (1, None, None),
        (None, "u", ""),
        (2, "u", f"<nav>{NOTE}</nav>"),
        (3, "u", long_page),
    ]
    pages = with_conflicting_columns(
        create_small_df(
            spark,
            [*rows, (4, "u", "just 😀")],
            "page_id bigint, url string, html string",
        )
    )
    articles = collect_rows(extraction.extract_articles(pages))
    assert sorted(row["n_chars"] for row in articles) == [0, 0, 0, 0, 6, 99_999]
    assert all(
        len(row["text"]) == row["n_chars"] and row["key"] == "mine" for row in articles
    )
    assert extraction.extract_articles(pages.limit(0)).count() == 0


def test_query_extracts_articles_with_and_without_semantic_tags(spark, sample_dir):
    articles = index_by_key(queries.page_articles(spark, sample_dir), "page_id")
    pages = read_table_rows(sample_dir, "pages")
    n_unlabelled_matches = 0
    for page in pages:
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.search(r"<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        lines = [
            " ".join(html.unescape(re.sub(r"<[^>]*>", "", block)).split())
            for block in blocks
        ]
        assert articles[page["page_id"]]["text"] == "\n".join(filter(None, lines))
        unlabelled_html = re.sub(
            r"<(/?)(?:article|nav|footer|div)[^>]*>", r"<\1div>", page["html"]
        )
        n_unlabelled_matches += (
            extract_main_text(unlabelled_html, extraction.SMOOTHING_LINES)
            == articles[page["page_id"]]["text"]
        )
    assert n_unlabelled_matches >= 0.97 * len(pages)
