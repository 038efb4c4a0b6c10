"""Test main-text extraction from HTML. All pages in this module are synthetic."""

import numpy as np
import pytest

from tests.llm.corpora import make_dirty_documents, collect_by_id, prose, table
from watchtide.llm.corpus import read_table
from watchtide.llm.extraction import network
from watchtide.llm.extraction.blocks import BlockParser
from watchtide.llm.extraction.main_text import (
    extract_main_text,
    predict_main_texts,
    train_block_classifier,
)

# Layouts held out from the block classifier's training data. Only {title} and {body} are main text.
SEMANTIC_LAYOUTS = [
    """<body class="single has-sidebar"><div id="cookie-bar"><p>{a}</p><button>OK</button></div><header><h1>{b}</h1>
    <nav>{links}</nav></header><div class="layout with-sidebar"><main><article><header><h1>{title}</h1></header>
    {body}<div class="share-buttons">{links}</div></article><section id="comments"><h2>{b}</h2><article
    class="comment"><div class="comment-content"><p>{a}</p><p>{c}</p></div></article></section></main>
    <aside><h3>{b}</h3><p>{c}</p></aside></div><footer><p>{a}</p></footer>""",
    """<form id="page"><table><tr><td class="leftMenu">{links}<td class="mainContent"><h2>{title}</h2>{body}
    <td class="adSlot">{a}</table><div class="copyright">{b}</div></form>""",
    """<div role="banner">{b}</div><div class="post"><h1>{title}</h1><div class="sponsored"><p>{a}</p></div>
    <div class="entry-content">{body}</div><form><label>{b}</label><input><p>{a}</p></form>
    <p hidden>{c}</p></div><ol class="commentlist"><li><p>{c}</p><li><p>{a}</p></ol>""",
    """<div class="navbar">{links}</div><div><h1>{title}</h1>{body}</div><div class="footer">{a}</div>""",
]
NON_SEMANTIC_LAYOUTS = [
    """<div class="x1">{links}</div><div class="x2"><div class="x3"><h1>{title}</h1>{body}</div>
    <div class="x4"><h3>{b}</h3>{links}</div></div><div class="x5">{b}</div>""",
    """<html><body><div>{links}</div><div><h1>{title}</h1>{body}</div><div><p>{b}</p></div>""",
]


@pytest.fixture(scope="module")
def weights(spark, extract_dir):
    return train_block_classifier(read_table(spark, extract_dir, "pages"))


def render_page(layout: str, seed: int) -> tuple[str, str]:
    """Return the HTML of a generated page and its expected main text."""
    title = prose(seed, 6)
    paragraphs = [
        prose(seed * 50 + n, 15 + 13 * n % 70) + "." for n in range(3 + seed % 9)
    ]
    links = (
        "<ul>"
        + "".join(f"<li><a href='/{n}'>{prose(n, 1 + n % 2)}</a>" for n in range(5))
        + "</ul>"
    )
    boilerplate = {
        "a": prose(seed + 1, 18) + ".",
        "b": prose(seed + 2, 3),
        "c": prose(seed + 3, 45) + ".",
    }
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return layout.format(title=title, body=body, links=links, **boilerplate), " ".join(
        [title, *paragraphs]
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a<b>b</b> &amp;lt; &eacute;&#x1F6D2;\n\t c<br>d<p>e &am",
            ["ab &lt; é\U0001f6d2 c d", "e &am"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c --><div>a<p>b</div>c',
            ["a", "b", "c"],
        ),
        ("<UL><LI>a<li><i>b</ul></span></p>1 < 2", ["a", "b", "1 < 2"]),
        (
            '<p title="x>y">a<span style="display: none">b</span><svg><text>c</text></svg>d',
            ["ad"],
        ),
        ("<div>" * 50_000 + "deep", ["deep"]),
        (f"&#{'0' * 5000}65; &#{'9' * 5000};", ["A \ufffd"]),
        ("<![x[ <p> <a <!-", []),
    ],
    ids=["references", "unseen", "unclosed", "hidden", "deep", "overlong", "broken"],
)
def test_parser_extracts_visible_text_of_leaf_blocks(html, blocks):
    assert [block.text for block in BlockParser().blocks(html)] == blocks


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(8)
    lengths = np.array([3, 1, 5])
    weights = {
        name: 5 * value.astype(float)
        for name, value in network.init_weights(4, rng, 3, 2).items()
    }
    features = rng.normal(size=(9, 4))
    labels = rng.integers(0, 2, 9)

    def compute_loss(name: str, delta: np.ndarray) -> float:
        scores = network.scores(
            weights | {name: weights[name] + delta}, features, lengths
        )
        return np.mean(np.logaddexp(0, scores) - labels * scores)

    for name, gradient in network.compute_gradients(
        weights, features, lengths, labels
    ).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        assert (gradient * step).sum() == pytest.approx(
            (compute_loss(name, step) - compute_loss(name, -step)) / 2, rel=1e-5
        )


def test_network_learns_labels_requiring_bidirectional_context():
    """An element is labeled positive if it lies between two markers."""
    rng = np.random.default_rng(9)

    def make_example() -> network.Example:
        markers = (rng.random(rng.integers(5, 25)) < 0.12).astype(np.float32)
        is_between = (np.cumsum(markers) > 0) & (np.cumsum(markers[::-1])[::-1] > 0)
        return network.Example(markers[:, None], is_between.astype(np.float32))

    weights = network.train([make_example() for _ in range(500)], steps=200)
    held_out = [make_example() for _ in range(100)]
    features, labels = map(np.concatenate, zip(*held_out))
    scores = network.scores(
        weights, features, np.array([len(example.labels) for example in held_out])
    )
    assert np.mean((scores > 0) == labels) > 0.99


@pytest.mark.parametrize(
    ("layouts", "least"), [(SEMANTIC_LAYOUTS, 0.98), (NON_SEMANTIC_LAYOUTS, 0.9)]
)
def test_exact_match_rate_on_unseen_layouts(weights, layouts, least):
    pages, expected = zip(
        *(render_page(layout, seed) for layout in layouts for seed in range(1, 31))
    )
    texts = predict_main_texts(weights, list(map(BlockParser().blocks, pages)))
    assert (
        np.mean([text == expected_text for text, expected_text in zip(texts, expected)])
        >= least
    )


def test_edge_case_pages_yield_non_null_text(spark, weights):
    html, text = render_page(SEMANTIC_LAYOUTS[0], 1)
    pages = {
        0: html,
        1: None,
        2: "",
        3: "<nav><a>Home</a></nav>",
        4: "<article><p>\U0001f6d2 ok</article>",
    }
    pages_df = table(spark, pages, "page_id", "html", url={0: "u"})
    extracted = extract_main_text(
        make_dirty_documents(pages_df, "page_id", "html"), weights
    )
    expected = {
        0: ("u", text, len(text)),
        4: (None, "\U0001f6d2 ok", 4),
    } | dict.fromkeys((1, 2, 3), (None, "", 0))
    assert collect_by_id(extracted, "url", "text", "n_chars") == expected
