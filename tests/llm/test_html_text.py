import html
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from betaloom.llm import html_text
from betaloom.llm.html_text import main_text
from betaloom.llm.queries import page_texts
from tests.llm.corpus_cases import assert_rows, generate_prose, write_corpus

FIRST = generate_prose(1, 70)
SECOND = generate_prose(2, 50)
OTHER = generate_prose(3, 25)
LINKS = "".join(f'<li><a href="/{i}">{generate_prose(10 + i, 3)}</a>' for i in range(6))
TITLE = "<h1>Title</h1>"
BODY = f"{TITLE}<p>{FIRST}<h2 id=legal>Part</h2><ul><li>One<li>Two</ul><p>Yes.<blockquote><p>{SECOND}</blockquote>"
ARTICLE = f"Title\n{FIRST}\nPart\nOne\nTwo\nYes.\n{SECOND}"
COMMENTS = "".join(
    f'<article class="comment"><p>{generate_prose(20 + i, 120)}</p></article>'
    for i in range(4)
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article>{BODY}</article>"
    f"<section id=comments><h2>Comments</h2>{COMMENTS}</section></main><aside><p>{OTHER}</aside><footer>{OTHER}",
    "named boxes": f'<body class="has-sidebar"><div id="cookieNotice">{OTHER}</div><div class="with-sidebar">'
    f'<div class=post>{BODY}<div class="ad-slot">{OTHER}</div><form><p>{OTHER}<button>Go</button></form></div>'
    f'<div class="sidebar"><p>{OTHER}</div></div>{COMMENTS}',
    "nameless boxes": f"<div class=a><ul>{LINKS}</ul></div><div class=b><div class=c>{BODY}<div><h3>More</h3>"
    f"<ul>{LINKS}</ul></div></div><div class=d><h3>About</h3><p>{generate_prose(4, 9)}</div></div><div class=e>© Someone</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td class=x>{BODY}<tr><td>Imprint</table>",
    "title apart": f"<div><div class=entry-header>{TITLE}</div><div class=u>{BODY.removeprefix(TITLE)}</div></div>",
    "boxes as paragraphs": f"<div class=a>{BODY.replace('<p>' + FIRST, f'<div>{FIRST}</div>')}</div><div>Imprint</div>",
    "nameless comments": f"<div class=a>{BODY}</div><div class=b>{COMMENTS.replace('article', 'div')}</div>".replace(
        "comment", "c"
    ),
    "nested comments": f"<article>{BODY}<section>{COMMENTS.replace('comment', 'c')}</section></article>",
    "page in a form": f"<form><div><ul>{LINKS}</ul></div><div>{BODY}</div></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_common_layouts(layout):
    assert (
        main_text(
            f"<!DOCTYPE html><html><head><title>Site</title></head>{LAYOUTS[layout]}"
        )
        == ARTICLE
    )


@pytest.mark.parametrize(
    "page",
    [
        "<form id=all><div id=menu><ul>{links}</ul></div><div id=content>{story}</div></form>",
        "<div class=content-sidebar-wrap><div class=content>{story}</div><div class=sidebar><p>{other}</div></div>",
        "<div class='layout sidebar-left'><article>{story}</article><aside><p>{other}</aside></div>",
        "<article class='post comments-open'>{story}</article><div class=comments><h2>Comments</h2><p>{other}</div>",
        "<a href=/>Home<a href=/next>Next</a><div>{story}</div>",
        "<div>{story}</div><div class=sidebar-container><p>{other}</div><form><p>{other}<p class=notice>Wrong</form>",
    ],
    ids=[
        "form",
        "layout box",
        "layout class",
        "state class",
        "unclosed link",
        "true furniture",
    ],
)
def test_extracts_article_without_h1_and_ignores_boilerplate_only_page(page):
    article_html = f"<h2>Title</h2><p>{FIRST}<p>{SECOND}"
    assert (
        main_text(page.format(story=article_html, links=LINKS, other=OTHER))
        == f"Title\n{FIRST}\n{SECOND}"
    )
    assert main_text(page.format(story="", links=LINKS, other=OTHER)) == ""


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;lt; b&nbsp;&#8364;\n\t c<b>d</b> <a href='x>y'>e</a> 1 < 2",
            "a &lt; b € cd e 1 < 2",
        ),
        (
            '<script>x="</p><p>no"</script><style>p{}</style><!-- <p>no --><p>yes<p hidden>no',
            "yes",
        ),
        (
            "<p><b>one<br>two<p>three</i></p></div><p>cut <a href=",
            "one\ntwo\nthree\ncut",
        ),
        ("plain text only", "plain text only"),
        (f"<nav><ul>{LINKS}</ul></nav><footer>{OTHER}</footer>", ""),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
        ("<p>start" + "<!--<a b='" * 20_000, "start"),
        (f"<p>a &#{'9' * 5000}; b &#{'0' * 5000}65; c &#00;", "a \ufffd b A c \ufffd"),
        ("<p><!-->one <!--->two <!-- no --!>three<!-- no -->", "one two three"),
        ("<script>a = '</script-x> no'</SCRIPT ><p>yes", "yes"),
        ("<p>yes<p style='DISPLAY : None'>no<p style='visibility:hidden'>no", "yes"),
    ],
    ids=range(11),
)
def test_html_parsing_matches_browser_behavior(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    "page",
    [
        "<article><h1>Title</h1><p>Lead.<section id=related-work><p>{0}</section><section id=discussion><p>{1}",
        "<h1>Title</h1><div class='story topic-social-policy'><p>Lead.<p>{0}<p>{1}</div>",
        "<h1>Title</h1><div class=side-effects><p>Lead.<p>{0}<p>{1}</div>",
        "<div><h1>Title</h1><div class=lead>Lead.</div><div class=text><p>{0}<p>{1}</div></div>",
        "<article><h1>Title</h1><p>Le<span class=advert>Buy!</span>ad.<p>{0}</p><amp-ad class=ad>{2}</amp-ad><p>{1}",
        "<div class=story><h1>Title</h1><p>Lead.<p>{0}<p>{1}<div class=kommentare><p>{2}<p>{2}</div></div>",
        "<div class=x><h1>Title</h1><p>Lead.<p>{0}<p>{1}<div><div class=y><p>{2}</div><div class=y><p>{2}</div>",
        "<article><h1>Title</h1><pre><span class=comment>Lead.</span></pre><p>{0}<div class=share>{2}</div><p>{1}",
    ],
    ids=[
        "slugs",
        "topic",
        "doubtful story",
        "lead",
        "inline adverts",
        "foreign comments",
        "records",
        "listing",
    ],
)
def test_scores_text_by_tag_path_using_class_and_id_only_as_weights(page):
    assert (
        main_text(page.format(FIRST, SECOND, OTHER))
        == f"Title\nLead.\n{FIRST}\n{SECOND}"
    )


def test_selects_by_text_ratios_without_class_hints():
    rng = random.Random(0)

    def compute_score(texts):
        char_count = sum(map(len, texts))
        punctuation_count = sum(text.count(".") + text.count(",") for text in texts)
        mean_length = sum(len(text) ** 2 for text in texts) / char_count
        return (
            mean_length
            * (1 + punctuation_count * mean_length / char_count)
            * char_count
        ) ** (1 / 3)

    for _ in range(100):
        containers = [
            [
                generate_prose(rng.random(), rng.randint(1, 60))
                for _ in range(rng.randint(1, 4))
            ]
            for _ in "abcd"
        ]
        page = "".join(
            f"<div class={class_name}><p>{'<p>'.join(texts)}</div>"
            for class_name, texts in zip("wxyz", containers)
        )
        high_score_indices = [
            i
            for i, texts in enumerate(containers)
            if 2 * compute_score(texts) >= max(map(compute_score, containers))
        ]
        assert main_text(page).splitlines() == sum(
            containers[high_score_indices[0] : high_score_indices[-1] + 1], []
        )


def test_sample_extraction_does_not_depend_on_boilerplate_lists(
    sample_dir, monkeypatch
):
    pages = pq.read_table(f"{sample_dir}/pages.parquet")["html"].to_pylist()
    baseline = list(map(main_text, pages))
    for name in ("FURNITURE", "FURNITURE_WORDS", "DOUBTFUL_WORDS"):
        monkeypatch.setattr(html_text, name, frozenset())
    assert list(map(main_text, pages)) == baseline


def test_returns_text_for_every_edge_case_row(spark, tmp_path):
    long_text = generate_prose(5, 50_000)
    pages = pa.table(
        {
            "page_id": [1, 1, None, 3, 4],
            "url": ["u", "u", None, "v", "w"],
            "html": ["<p>𝒳y", "<p>𝒳y", None, "", f"<p>{long_text}"],
            "text": ["clash"] * 5,
        }
    )
    expected = [
        (1, "u", "𝒳y", 2),
        (1, "u", "𝒳y", 2),
        (None, None, "", 0),
        (3, "v", "", 0),
        (4, "w", long_text, len(long_text)),
    ]
    assert_rows(page_texts(spark, write_corpus(tmp_path, pages=pages)), expected)


def test_extracted_text_matches_article_element_on_sample(spark, sample_dir):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1|br|b)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    expected = [(page["page_id"], extract_article_text(page["html"])) for page in pages]
    assert_rows(page_texts(spark, sample_dir).select("page_id", "text"), expected)
