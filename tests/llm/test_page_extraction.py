"""Tests for main-text extraction. All pages, reader comments and adverts are synthetic."""

import random
import re
from html import unescape

import numpy as np
import pytest

from reelgauge.llm.pages.blocks import parse_page
from reelgauge.llm.pages.extraction import fit_block_labeller, extract_main_text
from reelgauge.llm.pages.features import FEATURE_DIM
from reelgauge.llm.pages.lstm import SequenceLabeller
from reelgauge.llm.queries import page_texts
from reelgauge.llm.recipe import read_corpus_table
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import assert_same_rows, make_df

PAGES_SCHEMA = "page_id long, html string"
NAV_LINKS_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/a>About us</a></ul>"
)
# Only the first template is used for training; the rest are held out.
TEMPLATES = {
    "landmarks": "<nav>{links}</nav><div class=ad>{a}</div><article><h1>{title}</h1>{body}"
    "</article><footer>&copy; {b}</footer>",
    "nested landmarks": "<header><h1>Site</h1><nav>{links}</nav></header><main><article><header>"
    "<h1>{title}</h1></header>{body}<aside><p>{a}</p></aside><form><p>{b}</p></form></article>"
    "<section id=comments><h2>Comments</h2><article><p>{a}</p></article></section></main>",
    "class names": "<body class=has-sidebar><div id=cookie-bar><p>{a}</p></div><div class=topMenu>"
    "{links}</div><div id=content><h1>{title}</h1><div class=entry-body>{body}</div><div "
    "class=comment><p>{b}</p></div></div><div id=sidebar><p>{a}</p></div><div id=foot>{b}</div>",
    "unmarked article": "<nav>{links}</nav><div class=c7><h1>{title}</h1>{body}</div>"
    "<aside><p>{a}</p></aside><footer><p>{b}</p></footer>",
    "no marks": "<div class=k1>{links}</div><div class=k2><div class=k3><h1>{title}</h1>{body}"
    "</div><div class=k4><h3>More</h3>{links}</div></div><div><p>&copy; {b}</p></div>",
    "custom elements": "<site-nav>{links}</site-nav><article-body><h1>{title}</h1>{body}"
    "</article-body><user-comments><p>{a}</p></user-comments><site-footer>{b}</site-footer>",
    "inline adverts": "<nav>{links}</nav><article><h1>{title}</h1><span class=advert><span>{a}"
    "</span> Buy</span>{body}<ins class=ad>{b}</ins></article>",
    "run-on names": "<div id=mainnav>{links}</div><div id=maincontent><h1>{title}</h1><div "
    "class=adbox>{a}</div>{body}<div class=commentlist><p>{b}</p></div></div>",
    "layout table": "<table><tr><td>{links}<td><h1>{title}</h1>{body}<tr><td>&copy; {b}</table>",
    "form around the page": "<nav>{links}</nav><form id=aspnetForm><div class=content><h1>{title}"
    "</h1>{body}</div></form><footer>&copy; {b}</footer>",
    "wrapper named after the sidebar": "<div class=menu>{links}</div><div class='layout "
    "sidebar-right'><div class=content><h1>{title}</h1>{body}</div><div class=sidebar><p>{a}</div>"
    "</div><footer>{b}",
    "site name as heading": "<h1>Site</h1><nav>{links}</nav><div class=content-sidebar-wrap><div "
    "class=content><h2>{title}</h2>{body}</div></div><footer>&copy; {b}</footer>",
    "feedback in the article": "<nav>{links}</nav><article><h1>{title}</h1>{body}"
    "<div class=feedback><p>{a}</p><p>{b}</p></div></article>",
    "comments in the article": "<nav>{links}</nav><article><h1>{title}</h1>{body}"
    "<section id=comments><h2>Comments</h2><p>{a}</p><p>{b}</p></section></article>",
    **{
        f"section on {subject}": "<nav>{links}</nav><article><h1>{title}</h1>{lead}<section id="
        + subject
        + "><h2>{heading}</h2>{rest}</section></article><footer>&copy; {b}</footer>"
        for subject in "discussion side-effects related-work binary-search social-history".split()
    },
}


def generate_pages(template, num_pages, seed):
    rng, pages = random.Random(seed), {}
    for _ in range(num_pages):
        title = prose(rng, 6)
        a = prose(rng, 14) + "."
        b = prose(rng, 9) + "."
        paragraphs = [
            prose(rng, rng.randint(2, 90)) + "." for _ in range(rng.randint(2, 9))
        ]
        lead, *rest = (f"<p>{paragraph}</p>" for paragraph in paragraphs)
        parts = {"lead": lead, "rest": "".join(rest), "body": "".join([lead, *rest])}
        html = template.format(
            links=NAV_LINKS_HTML, title=title, heading=a[:9].strip(), a=a, b=b, **parts
        )
        paragraphs[1:1] = [a[:9].strip()] * ("{heading}" in template)
        pages[html] = "\n\n".join([title, *paragraphs])
    return pages


@pytest.fixture(scope="module")
def labeller(spark):
    pages = [*generate_pages(TEMPLATES["landmarks"], 80, seed=1), None, ""]
    return fit_block_labeller(
        with_conflicting_columns(make_df(spark, PAGES_SCHEMA, enumerate(pages)))
    )


def run_extraction(spark, labeller, html_pages):
    texts_df = make_df(spark, PAGES_SCHEMA, enumerate(html_pages)).select(
        "page_id", extract_main_text("html", labeller)
    )
    return [text for _, text in sorted(texts_df.collect())]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<title>t</title><script>'</p>'</script><style>p{}</style><!-- c -->x", ["x"]),
        (
            "<p> a\n &amp;&nbsp;<b>b</b>c<br>d &#x1F600; &lt;p&gt;<p>e",
            ["a & bc d 😀 <p>", "e"],
        ),
        ("<div>a<ul><li>b<li>c</ul>d</div></div></p>", ["a", "b", "c", "d"]),
        (
            "a<span hidden><span>x</span>y</span><p style='display: none'>z</p><button>w",
            ["a"],
        ),
        ("1 < 2 <![what]> <p", ["1 < 2"]),
        ("<div>" * 50_000 + "deep", ["deep"]),
        (
            "<x-a>a</x-a><x-b>b <x-c>c</x-c> d</x-b><p><x-c>e</x-c> f",
            ["a", "b c d", "e f"],
        ),
        (
            "<i class=ad>a <i>b</i> c</i>d<pre><i class=comment>e</i> f</pre>",
            ["a b c", "d", "e f"],
        ),
    ],
    ids=range(8),
)
def test_parse_page_splits_html_into_blocks(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


def test_batched_lstm_matches_stepwise_reference():
    rng = np.random.default_rng(0)
    model = SequenceLabeller(4, rng, dense=5, hidden=3)
    lengths = np.array([3, 0, 7, 1, 7])
    weights = model.weights
    sequences = [rng.normal(size=(length, 4)) for length in lengths]

    def run_lstm(inputs, direction):
        hidden = cell = np.zeros(3)
        for x in inputs:
            gates = (
                np.append(x, 1) @ weights[direction]
                + hidden @ weights[f"{direction} loop"]
            )
            input_gate, forget_gate, output_gate = 1 / (
                1 + np.exp(-gates[:9].reshape(3, 3))
            )
            cell = forget_gate * cell + input_gate * np.tanh(gates[9:])
            hidden = output_gate * np.tanh(cell)
            yield hidden

    expected = []
    for vectors in sequences:
        inputs = [
            np.maximum(np.append(vector, 1) @ weights["dense"], 0) for vector in vectors
        ]
        states = zip(
            inputs,
            run_lstm(inputs, "forward"),
            list(run_lstm(inputs[::-1], "backward"))[::-1],
        )
        expected += [
            (np.concatenate([*state, [1]]) @ weights["output"])[0] for state in states
        ]
    actual = model.logits(model.embed(np.vstack(sequences)), lengths)
    assert actual.tolist() == pytest.approx(expected)


def test_block_with_zero_logit_is_excluded(spark):
    zero_logit_model = SequenceLabeller(FEATURE_DIM, np.random.default_rng(0))
    zero_logit_model.weights["output"][:] = 0
    assert run_extraction(
        spark, zero_logit_model, ["<article><p>Either way.</article>"]
    ) == [""]


def test_sample_page_text_matches_article_element(spark, sample_dir):
    def get_article_text(html):
        inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1].replace(
            "<br>", " "
        )
        blocks = (
            re.sub("<.*?>", "", block) for block in re.split("</?(?:p|h1)>", inner_html)
        )
        return "\n\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    pages = read_corpus_table(spark, sample_dir, "pages").collect()
    expected = [
        (page_id, url, get_article_text(html), len(get_article_text(html)))
        for page_id, url, html in pages
    ]
    assert_same_rows(page_texts(spark, sample_dir), expected)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model = SequenceLabeller(4, rng, dense=5, hidden=3)
    model.weights = {
        name: weights.astype(float) for name, weights in model.weights.items()
    }
    lengths = np.array([3, 5, 1])
    vectors = rng.normal(size=(9, 4))
    labels = rng.integers(2, size=9)

    def compute_loss():
        logits = model.logits(model.embed(vectors), lengths)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in model.gradients(vectors, lengths, labels).items():
        for idx in np.ndindex(gradient.shape):
            base_loss = compute_loss()
            model.weights[name][idx] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[idx], abs=1e-5
            )
            model.weights[name][idx] -= 1e-7


def test_labeller_learns_bidirectional_context():
    rng = np.random.default_rng(2)

    def make_span_example():
        first, last = np.sort(rng.choice(12, 2, replace=False))
        positions = np.arange(12)
        markers = np.stack([positions == first, positions == last], axis=1)
        return markers.astype(np.float32), (
            (first < positions) & (positions < last)
        ).astype(np.float32)

    model = SequenceLabeller(2, rng)
    model.fit([make_span_example() for _ in range(300)], rng, steps=150)
    vectors, labels = map(
        np.concatenate, zip(*(make_span_example() for _ in range(30)))
    )
    assert ((model.logits(model.embed(vectors), np.full(30, 12)) > 0) == labels).all()


@pytest.mark.parametrize("name", TEMPLATES)
def test_exact_match_rate_on_unseen_pages(spark, labeller, name):
    pages = generate_pages(TEMPLATES[name], 100, seed=2)
    exact_matches = sum(
        a == b for a, b in zip(run_extraction(spark, labeller, pages), pages.values())
    )
    assert exact_matches >= (100 if name == "landmarks" else 95)


def test_handles_edge_case_pages(spark, labeller):
    paragraphs = [prose(random.Random(n), 30) + "." for n in range(6_000)]
    long_page = f"<nav>{NAV_LINKS_HTML}</nav><article><p>{'<p>'.join(paragraphs)}</article><footer>x</footer>"
    html_pages = [
        None,
        "",
        "<p> </p>",
        f"<nav>{NAV_LINKS_HTML}</nav>",
        paragraphs[0],
        paragraphs[0],
        long_page,
    ]
    expected = ["", "", "", "", paragraphs[0], paragraphs[0], "\n\n".join(paragraphs)]
    assert run_extraction(spark, labeller, html_pages) == expected


def test_fit_on_empty_input_returns_usable_labeller(spark):
    labeller = fit_block_labeller(make_df(spark, PAGES_SCHEMA, []))
    assert run_extraction(spark, labeller, []) == []
    assert run_extraction(
        spark, labeller, [f"<nav>{NAV_LINKS_HTML}</nav><article><p>Kept.</article>"]
    ) == ["Kept."]
