import html
import math
import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import collect_sorted, prose, with_conflicting_columns
from tests.support import LARGE_DATA_CONF, session_settings
from widthwise.llm import html_extraction
from widthwise.llm.tables import SCHEMAS, read_table
from widthwise.settings import BROADCAST_BYTES

MARKUP_CASES = {
    None: "",
    "": "",
    "<nav><a href='/'>Home</a></nav><!-- never closed <p>x": "",
    "bare 1 < 2 &amp; text": "bare 1 < 2 & text",
    "<title>T</title><script>a='</p><p>'</script><style>p{}</style><p>A&nbsp; b\n&#233;<b>c</b> <p>&lt;d&gt;<br>e": (
        "A b éc\n<d>\ne"
    ),
    "<header><h1>Site</h1></header><article><header><h1>Title</h1><p>By me</p></header><p title='a>b'>Body "
    "<span class='ad'>Buy</span><a href=x>link</a></p><div class=userComments><p>First!</div></article><p>Legal": (
        "Title\nBody link"
    ),
    "<form><main><ul><li>one<li>two<ul><li>three</ul></ul><form>Search</form><p hidden>no</main></form>": (
        "one\ntwo\nthree"
    ),
    "<div class='has-sidebar'><div><a href=a>Menu</a> | <a href=b>More</a></div><p>Text<div id=cookie-bar>OK": "Text",
    "<article>Teaser</article><article><h1>Real</h1><table><tr><td>a<td>b<tr><td>c</table></article>": "Real\na\nb\nc",
    "<div class=a>Buy now</div><div><div><h1>Title</h1></div><div><p>A story of some length</div></div><div>Nice!": (
        "Title\nA story of some length"
    ),
    "<title>Title - Site</title><form><div class='sidebar-left'><div class=entry-header><h1>Title</h1><p>By me</div>"
    "<p>Text</p><div class=sidebar><h2>More</h2><p>Teaser</div></div></form>": "Title\nText",
    "<article><h1>Title</h1><p>Text</p><div><b>Anzeige</b><p>Buy.</div>"
    "<article class=comment><p>A reply</article><article>Jo says:<p>Another</article></article>": "Title\nText",
    "<article><h1>Title</h1><p>One.</p><div>Figure 1<p>Left</div><div>Figure 2<p>Right</div><p>Two.": (
        "Title\nOne.\nFigure 1\nLeft\nFigure 2\nRight\nTwo."
    ),
    "<div>" * 20_000 + "deep" + "</span>" * 20_000 + "&#" + "9" * 5000: "deep�",
    "<article>" + "<p>again" * 30_000: "\n".join(["again"] * 30_000),
}


# Article fragments that resemble boilerplate, mapped to their expected text.
BOILERPLATE_LOOKALIKES = {
    '<section id="related-work"><h2 id="social-security">Pensions</h2><p>Earlier studies.</section>': (
        "Pensions\nEarlier studies."
    ),
    '<section id="navigation"><header><h2>At sea</h2></header><p>By the stars.</section>': "At sea\nBy the stars.",
    '<pre><code>x = 1 <span class="comment"># why</span></code></pre>': "x = 1 # why",
    '<p>The price is <span class="share-price">42</span> now.': "The price is 42 now.",
    "<p><a href=a>A long list of further reading</a></p><ul><li><a href=b>and more of it</a></ul>": (
        "A long list of further reading\nand more of it"
    ),
    "<section><h2>Responses</h2><table><tr><td>Oil<td class=share>12%</table></section>": "Responses\nOil\n12%",
    "<div>Step 1<p>Mix.</div><div>Step 2<p>Bake.</div>": "Step 1\nMix.\nStep 2\nBake.",
    "<article>10:32<p>A live update.</article><article>10:40<p>One more.</article>": (
        "10:32\nA live update.\n10:40\nOne more."
    ),
}


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(
            [(n, *row) for n, row in enumerate(rows)], SCHEMAS["pages"]
        )
    )


def extract_texts(spark, rows) -> list[str]:
    extracted = collect_sorted(
        html_extraction.extract_main_text(pages(spark, rows)), "page_id"
    )
    assert all(row.n_chars == len(row.text) for row in extracted)
    return [row.text for row in extracted]


def make_site_page(seed: int) -> str:
    """Build a page whose boilerplate cannot be identified from tags or class names."""
    return (
        f"<div class='x1'>Welcome, dear visitor</div><div class='k'><h2>Story {seed}</h2><p>{prose(seed, 30)}</p>"
        f"<p>A line in every story.</p><p class='q'>Tell your friends</p></div><div>Offer {seed % 2} ends soon</div>"
    )


def test_pages_without_url_are_cleaned_by_markup_rules(spark):
    assert extract_texts(spark, [(None, source) for source in MARKUP_CASES]) == list(
        MARKUP_CASES.values()
    )


def test_preserves_article_content_resembling_boilerplate(spark):
    rows = [
        (None, f"<article><h1>Title</h1><p>Text.</p>{fragment}</article>")
        for fragment in BOILERPLATE_LOOKALIKES
    ]
    expected = [f"Title\nText.\n{text}" for text in BOILERPLATE_LOOKALIKES.values()]
    for n in range(120):
        tag = ("article", "div")[n // 60]
        colour = ("red", "blue")[n % 2]
        spec_table = f"<table><tr><th class=k>The colour of the housing<td class=v>{colour}</table>"
        rows.append(
            (
                f"//{tag}.example/{n}",
                f"<{tag}><h1>Item {n}</h1><p>{prose(n, 20)}</p>{spec_table}</{tag}>",
            )
        )
        expected.append(
            f"Item {n}\n{prose(n, 20)}\nThe colour of the housing\n{colour}"
        )
    rows += [
        (
            "//reprints.example",
            f"<article><h1>Take {n}</h1><div><p>One story.</div></article>",
        )
        for n in range(20)
    ]
    expected += [f"Take {n}\nOne story." for n in range(20)]
    assert extract_texts(spark, rows) == expected


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_CONF, LARGE_DATA_CONF | {BROADCAST_BYTES: 200}]
)
def test_removes_site_template_and_preserves_articles(spark, settings):
    rows = [
        (f"https://Site.example:8080/{seed}", make_site_page(seed))
        for seed in range(30)
    ]
    rows += [
        ("https://other.example/", make_site_page(0)),
        *[("http://copies.example", "<p>Same story")] * 5,
    ]
    with session_settings(spark, settings):
        *articles, single_page_text, duplicate_text = extract_texts(spark, rows)[:32]
    assert articles == [
        f"Story {seed}\n{prose(seed, 30)}\nA line in every story." for seed in range(30)
    ]
    assert (
        "Welcome, dear visitor" in single_page_text and duplicate_text == "Same story"
    )


def test_removes_small_section_template_from_large_site(spark):
    articles = [prose(seed, 10) for seed in range(6000)]
    notice = "<p class='q'>Tell your friends</p>"
    # The section accounts for 1.5% of the site's pages.
    rows = [
        (f"//big.example/{n}", f"<article><p>{article}</p>{notice * (n < 90)}")
        for n, article in enumerate(articles)
    ]
    assert extract_texts(spark, rows) == articles


# Each template takes an article's title and body, a per-page teaser, an advert from a small pool, and comments.
TEMPLATES = {
    "semantic": "<header><h1>Daily</h1></header><main><article><header><h1>{title}</h1></header>{body}"
    "<section><h2>Comments</h2>{comments}</section></article><aside>{teaser}</aside></main><div class=ad>{advert}",
    "opaque": "<div class=a><h1>Daily</h1></div><div class=b><div class=c><h1>{title}</h1><div class=d>{body}</div>"
    "<div class=e>{advert}</div><div class=f>{comments}</div></div><div class=g>{teaser}</div></div>",
    "flat": "<div><p>{teaser}</p></div><div><h2>{title}</h2>{body}{comments}</div><div>We use cookies. {advert}</div>",
    "table": "<table><tr><td class=l><h3>Today</h3>{teaser}<td class=m><h1>{title}</h1>{body}"
    "<tr><td>{comments}</table>",
}


@pytest.mark.parametrize("name", TEMPLATES)
def test_extracts_articles_of_any_length_despite_varying_boilerplate(spark, name):
    rng, rows, expected = random.Random(1), [], []
    for page in range(90):
        # A third of the pages contain the same article.
        seed = page if page % 3 else 0
        title, paragraphs = prose(seed, 5), [
            prose(100 * seed + n, 3 + 37 * (seed % 5)) for n in range(1 + seed % 4)
        ]
        comments = "".join(
            f"<div class=u><div class=v>reader{rng.random():.4f}</div><p>{prose(rng.random(), 60)}</p></div>"
            for _ in range(rng.randint(0, 4))
        )
        parts = {
            "teaser": prose(rng.random(), 40),
            "advert": prose(-1 - rng.randrange(5), 12),
            "comments": comments,
        }
        source = TEMPLATES[name].format(
            title=title, body="".join(f"<p>{text}</p>" for text in paragraphs), **parts
        )
        rows.append(
            (
                f"https://{name}.example/{page}",
                f"<title>{title} | Daily</title>{source}",
            )
        )
        expected.append("\n".join([title, *paragraphs]))
    assert extract_texts(spark, rows) == expected


@pytest.mark.parametrize("url", [None, "https://split.example/"])
def test_extracts_full_article_split_across_two_containers(spark, url):
    layouts = [
        "<section><h1>{}</h1>{}</section><section>{}</section>",
        "<div class=a><h1>{}</h1><p>{}</div><div class=ad>Buy</div><div class=b><p>{}</div><div class=c>Welcome",
        "<div class=d><div class=e><h1>{}</h1><p>{}</div></div><div class=f><ul><li>{}</ul></div>",
    ]
    articles = [
        (prose(seed, 4), prose(100 + seed, 55), prose(200 + seed, 45))
        for seed in range(30)
    ]
    rows = [
        (url, layouts[n % 3].format(*article)) for n, article in enumerate(articles)
    ]
    assert extract_texts(spark, rows) == ["\n".join(article) for article in articles]


def test_importance_is_low_for_template_and_high_for_article(spark):
    parsed_df = html_extraction.parse_pages(
        pages(spark, [("//a.example", make_site_page(seed)) for seed in range(16)])
    )
    tree_df = html_extraction.build_site_style_tree(parsed_df)
    *template_scores, article_score = sorted(
        row.importance for row in tree_df.collect()
    )
    assert template_scores == pytest.approx([0, 0, 0.25]) and article_score > 0.85


def test_importance_matches_reference_and_counts_duplicate_pages_once(spark):
    rng = random.Random(8)
    pool_sizes = {"a": 1, "b": 3, "c": 12, "d": 500}

    def sample_texts(name: str) -> list[str]:
        return [
            f"{name * rng.randint(1, pool_sizes[name])}."
            for _ in range(rng.randint(1, min(pool_sizes[name], 3)))
        ]

    site = [
        {"own": [f"Page {n}."]}
        | {name: sample_texts(name) for name in pool_sizes if rng.random() < 0.8}
        for n in range(40)
    ]
    expected = []
    for name in ("own", *pool_sizes):
        occurrences = [page[name] for page in site if name in page]
        style_counts = Counter(map(len, occurrences)).values()
        presentation = -sum(
            n / len(occurrences) * math.log(n / len(occurrences), len(site))
            for n in style_counts
        )
        doc_freq = Counter(text for page in occurrences for text in set(page))
        content = 1 - sum(
            len(text) * math.log(n, len(site)) for text, n in doc_freq.items()
        ) / sum(map(len, doc_freq))
        expected.append(
            (
                content,
                presentation,
                1 - (1 - presentation) * (1 - content),
                len(occurrences),
            )
        )

    sources = [
        "".join(f"<div class={name}><p>{'<p>'.join(page[name])}</div>" for name in page)
        for page in site
    ]
    parsed_df = html_extraction.parse_pages(
        pages(spark, [("//a.example", page) for page in sources + sources[:1] * 30])
    )
    tree_df = html_extraction.build_site_style_tree(parsed_df).select(
        "content", "presentation", "importance", "pages"
    )
    assert sorted(map(tuple, tree_df.collect())) == [
        pytest.approx(row, abs=1e-9) for row in sorted(expected)
    ]


def test_empty_input_returns_no_rows(spark):
    assert extract_texts(spark, []) == []


def article_of(source: str) -> str:
    blocks = re.split(
        "<[^>]*>", re.search("<article>(.*?)</article>", source, re.DOTALL)[1]
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def test_extracts_sample_articles_without_reparsing(spark, sample_dir):
    page_rows = collect_sorted(read_table(spark, sample_dir, "pages"), "page_id")
    texts_df = html_extraction.page_texts(spark, sample_dir)
    assert [row.text for row in collect_sorted(texts_df, "page_id")] == [
        article_of(page.html) for page in page_rows
    ]
    assert not re.search(
        "Python|Arrow|pages.parquet",
        texts_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_style_tree_alone_cleans_nearly_all_sample_pages(
    spark, sample_dir, record_property
):
    pages_df = read_table(spark, sample_dir, "pages")
    rows = collect_sorted(
        html_extraction.extract_main_text(
            pages_df, html_extraction.StyleTreeSettings(use_markup=False)
        ),
        "page_id",
    )
    n_correct = sum(
        row.text == article_of(page.html)
        for row, page in zip(rows, collect_sorted(pages_df, "page_id"))
    )
    record_property("right by the tree alone", f"{n_correct} of {len(rows)}")
    assert n_correct >= 0.97 * len(rows)


def test_style_tree_removes_sample_template_without_markup_hints(spark, sample_dir):
    sources = [
        page.html
        for page in collect_sorted(read_table(spark, sample_dir, "pages"), "page_id")
    ]

    def strip_markup_hints(source: str) -> str:
        source = re.sub(
            "<(nav|article|footer)>",
            lambda match: f"<div class={match[1][::-1]}>",
            source,
        )
        return re.sub(
            "</(nav|article|footer)>",
            "</div>",
            re.sub('</?a( [^>]*)?>| class="ad"', "", source),
        )

    pages_df = pages(
        spark, [("//one.example", strip_markup_hints(source)) for source in sources]
    )
    rows = collect_sorted(html_extraction.extract_main_text(pages_df), "page_id")
    assert [row.text for row in rows] == list(map(article_of, sources))
    assert all(row.tree_chars > 0 and row.markup_chars == 0 for row in rows)
