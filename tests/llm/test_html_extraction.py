"""All sites and pages in these tests are synthetic."""

import html
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starwright.llm.html_extraction import extract_main_text
from starwright.llm.html_tree import parse_html
from starwright.llm.queries import page_texts
from starwright.llm.wrappers import Slot, Wrapper, simple_tree_matching
from tests.llm.corpus import prose, sample, table
from tests.support import data_folder, sort_rows, collect_sorted_rows

LAYOUTS = {
    "semantic": """<header>{fixed}</header><nav>{links}</nav><main><article><h1>{title}</h1>{first}
        <div class="ad-slot">{noise}</div><div class=k3>Tell your friends</div>{rest}
        <section id="comments"><article>{long_noise}</article></section></article><aside>{noise}</aside></main>""",
    "meaningless classes": """<div class=a1>{links}</div>{sometimes}<div class=b><div class=c><h1>{title}</h1>
        <div class=d>{first}<p class=e>Read on below</p>{rest}</div></div><div class=f><p>{fixed}<p>{noise}</div></div>
        <div class=g>{fixed}</div>""",
    "unmarked comments": """<div class=x><div class=y><h1>{title}</h1>{first}{rest}</div>
        <div class=z><h3>Your say</h3><div class=u><b>{noise}</b><p>{long_noise}</div>
        <div class=u><p>{noise}</div></div></div>""",
    "bare divs": """{sometimes}<div>{links}</div><div><div><h1>{title}</h1>{first}{rest}<ul><li>{links}</ul></div>
        <div>{fixed}</div></div><div>{noise}</div>""",
    "grid rows": """<div class=row>{links}<p>{noise}</div><div class=row><div class=col><h1>{title}</h1>{first}{rest}
        </div><div class=col><p>{noise}</div></div><div class=row><p>{fixed}</div>""",
    "no container": "<div>{links}</div><p>{fixed}<h1>{title}</h1>{first}{rest}<p>All rights reserved",
    "sections": "<div><h1>{title}</h1><section>{first}</section><section>{rest}</section></div><div>{noise}</div>",
    "table in a form": """<form><table><tr><td>{links}<td><h1>{title}</h1>{first}{rest}<td>{noise}
        <tr><td>All rights reserved</table></form>""",
    "frame named after its sidebar": """<div class="content-sidebar-wrap">
        <div class=post><h1>{title}</h1>{first}{rest}</div><div class=sidebar>{fixed}</div></div>""",
}
HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <a> </a> <nav> <td> <h1> <main> <![ < & x y".split()
)


def line(seed, num_words):
    return " ".join(prose(seed, num_words).split())


def site(layout, num_pages):
    """Yield (HTML, expected text) pairs for the given layout."""
    for n in range(1, num_pages + 1):
        title, paragraphs = line(n, 5), [
            line(100 * n + i, 5 + 17 * (n + i) % 60) for i in range(1 + n % 7)
        ]
        page = LAYOUTS[layout].format(
            title=title,
            first=f"<p>{paragraphs[0]}</p>",
            rest="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs[1:]),
            links=" | ".join(
                f'<a href="/{link}">{line(7 * n + link, 4)}</a>' for link in range(6)
            ),
            fixed=line(0, 400),
            noise=line(-n, 8),
            long_noise=line(-9 * n, 150),
            sometimes=f"<div>{line(0, 30)}</div>" * (n % 2),
        )
        yield f"<html><head><title>{title}</title></head><body>{page}", "\n".join(
            [title, *paragraphs]
        )


def extract_texts(*pages):
    return Wrapper([parse_html(page) for page in pages]).texts


def pages_table(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    pages, expected = zip(*site(layout, 12))
    assert extract_texts(*pages) == list(expected)


def test_removing_unmarked_boilerplate_requires_page_alignment():
    (page, expected), (other_page, _) = site("meaningless classes", 2)
    assert (
        extract_texts(page) != [expected]
        and extract_texts(page, other_page)[0] == expected
    )


def test_duplicate_articles_and_shared_lines_are_not_treated_as_boilerplate():
    pages, expected = zip(*site("bare divs", 6))
    assert extract_texts(*[pages[0]] * 30, *pages) == [expected[0]] * 30 + list(
        expected
    )
    articles = [
        f"<article><h1>Daily</h1><p>Good morning.<p>{line(n, 9)}</article>"
        for n in range(9)
    ]
    assert extract_texts(*articles) == [
        f"Daily\nGood morning.\n{line(n, 9)}" for n in range(9)
    ]


def test_tree_matching_preserves_depth_and_sibling_order():
    pages = ["<h1>a</h1><ul><li>b</ul><p>c", "<ul><li>d</ul><h1>e</h1><p>f"]
    size, pairs = simple_tree_matching(
        *[Slot.of(0, [parse_html(page)]) for page in pages]
    )
    assert size == 6 and [(left, right) for left, right, _ in pairs] == [(1, 0), (2, 2)]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;amp; b&nbsp;&#x1F600; &eacute;\n\t &lt;i&gt; </p>",
            "a &amp; b 😀 é <i>",
        ),
        (
            '<script>a="</p>"</script><style>p{}</style><!-- <p>no</p> --><p title=">">one<p>two',
            "one\ntwo",
        ),
        (
            "<p><b>bo</b>ld <a href=x>link</a><br>next<p><b>open<p>shut</b> on",
            "bold link\nnext\nopen\nshut on",
        ),
        (
            '<p>a<span class=ad><span>b</span>c</span>d<p hidden>e<p style="display: none">f<p>g',
            "ad\ng",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table><form>e</form></article>",
            "a\nb\nc\nd",
        ),
        ("</div></p>stray<![if x]>text<div", "straytext"),
        (
            "<article><p>one<p>two<div><div>A<p>a</div><div>B<p>b</div></div></article>",
            "one\ntwo",
        ),
        ("<nav>only a menu</nav>", ""),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=range(9),
)
def test_extracted_text_matches_browser_rendering(page, text):
    assert extract_texts(page) == [text]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS)), min_size=1))
def test_malformed_html_never_raises(pages):
    assert len(extract_texts(*map("".join, pages))) == len(pages)


def test_extracts_every_row_regardless_of_host_partitioning(spark):
    page_counts = {"meaningless classes": 150, "bare divs": 9, "semantic": 5}
    sites = {
        f"https://h{len(layout)}.test": site(layout, count)
        for layout, count in page_counts.items()
    }
    pages = [
        (f"{host}/{n}", *page)
        for host, host_pages in sites.items()
        for n, page in enumerate(host_pages)
    ]
    paragraphs = [line(n, 40) for n in range(5000)]
    pages += [
        ("http://long.test", "<p>".join(paragraphs), "\n".join(paragraphs)),
        ("http://h9.test/none", None, ""),
    ]
    pages += [
        (None, "<p>no address", "no address"),
        ("junk", "plain text", "plain text"),
        ("", "", ""),
    ]
    rows = [*enumerate(pages), (0, pages[0]), (None, pages[1])]
    result_df = extract_main_text(
        pages_table(spark, [(n, url, page) for n, (url, page, _) in rows]),
        lane_pages=40,
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (n, url, text) for n, (url, _, text) in rows
    )
    assert collect_sorted_rows(extract_main_text(pages_table(spark, []))) == []


@pytest.mark.parametrize("others", [0, 40])
def test_extracts_duplicate_articles_with_different_teasers(spark, others):
    templates = [
        "<div class=content><article>{story}</article></div><div class=more>{teaser}</div>",
        "<div class=content>{story}</div><div class=more>{teaser}</div>",
        "<main><div class=content>{story}</div><div class=more>{teaser}</div></main>",
    ]
    rows, expected = [], []
    for host, template in enumerate(templates):
        for n, seed in enumerate([0] * 60 + list(range(1, others + 1))):
            lines = [line(10 * seed + i, 50) for i in range(3)]
            last_block = "<p>{}</p>" if seed else "<div class=facts>{}</div>"
            page = template.format(
                story=("<p>{}</p><p>{}</p>" + last_block).format(*lines),
                teaser=line(1000 + n, 8),
            )
            rows.append((len(rows), f"https://h{host}.test/{seed}?visit={n}", page))
            expected.append((len(expected), "\n".join(lines)))
    assert (
        collect_sorted_rows(
            extract_main_text(pages_table(spark, rows)), "page_id", "text"
        )
        == expected
    )


@pytest.mark.parametrize("story", ["<article><p>{}</article>", "<p>{}"])
def test_extracts_duplicate_articles_with_different_titles(story):
    pages = [
        f"<h1>Page {n}</h1><div class=content>{story.format(line(1, 80))}</div>"
        for n in range(24)
    ]
    assert extract_texts(*pages) == [f"Page {n}\n{line(1, 80)}" for n in range(24)]


@pytest.mark.parametrize(
    "frame",
    [
        "<div class=content><h1>Title</h1>{story}</div><div class=more><p>{remark}<p>{remark}</div>",
        "<article><h1>Title</h1><p>{n} views</p><div class=b>{story}</div><div class=z><p>{remark}</div></article>",
        "<h1>Title</h1>{story}<p>{n} views",
        "<div class=content>{story}</div><div class=more>{remark}</div>",
    ],
    ids=range(4),
)
def test_extracts_duplicate_articles_with_different_comments_and_view_counts(frame):
    lines = [line(i, 50) for i in range(3)]
    story = "".join(f"<p>{text}</p>" for text in lines)
    pages = [
        frame.format(story=story, n=n, remark=line(100 + n, 60)) for n in range(30)
    ]
    assert all("\n".join(lines) in text for text in extract_texts(*pages))


@pytest.mark.parametrize("cohort_pages", [1, 24])
def test_learns_template_from_entire_host(spark, cohort_pages):
    first_page, *other_pages = site("meaningless classes", 12)
    pages = [first_page] * 150 + other_pages
    rows = [(n, f"https://one.test/{n:03}", page) for n, (page, _) in enumerate(pages)]
    result_df = extract_main_text(
        pages_table(spark, rows), lane_pages=100, cohort_pages=cohort_pages
    )
    assert collect_sorted_rows(result_df, "page_id", "text") == [
        (n, text) for n, (_, text) in enumerate(pages)
    ]


def test_sample_page_texts_match_article_elements(spark):
    expected = []
    for page in sample("pages", "sf0.1"):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(page_texts(spark, data_folder("sf0.1"))) == sorted(
        expected
    )
