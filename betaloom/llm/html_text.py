"""Extract main text from HTML using tag-path ratios (Wu, Li, Hu and Wu 2013, "Web news extraction via path ratios").

Article text is concentrated on a few root-to-leaf tag paths with long, punctuated text runs, while menus and notices use
other paths with little text or punctuation. Each page's text is aggregated by path, and each path's ratios are fused
into one score. Scores are smoothed across the page so that headings and short lines benefit from nearby content, and
text above a threshold is kept. Tags and names that suggest boilerplate down-weight a path but never exclude it
outright. Pages are processed independently, so no shuffle is needed.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html import unescape
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from betaloom.llm.batches import slice_batches
from betaloom.llm.corpus import null_to_empty

# HTML element categories.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header main nav section td".split()
)
BLOCK_TAGS = CONTAINER_TAGS.union(
    HEADING_TAGS,
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr legend li menu".split(),
    "ol p pre summary table tbody tfoot th thead tr ul".split(),
)
IGNORED_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
FURNITURE = frozenset("aside dialog footer form menu nav".split())
# Maps a start tag to the open elements it implicitly closes, since their end tags may be omitted.
IMPLICIT_CLOSE_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLICIT_CLOSE_TAGS |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(
    HEADING_TAGS | {"p"}, HEADING_TAGS
)

# Boilerplate keywords in class, id and role attributes, and ambiguous keywords that could also be the article's topic.
FURNITURE_WORDS = frozenset(
    """ad ads adv advert adverts advertisement advertising anzeige breadcrumb breadcrumbs comentarios comment
    commentaires commenti comments complementary consent contentinfo cookie cookies dialog footer kommentare masthead
    menu modal nav navbar navigation newsletter pagination popup promo publicidad sidebar signup sponsored subscribe
    toolbar topbar werbung""".split()
)
DOUBTFUL_WORDS = frozenset(
    """alert banner copyright disclaimer discussion foot legal notice pager recommended related replies reply respond
    share sharing side social sponsor teaser widget""".split()
)

# Keywords that identify the article, and class names that only describe a state, such as "has-sidebar".
ARTICLE_KEYWORDS = frozenset("article entry post story".split())
STATE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:has|is|no|with|tag|category)[-_]\S*|comments[-_](?:open|closed))"
)

# Tags and keywords for page chrome, and keywords for layout containers that may wrap both the chrome and the article.
PAGE_CHROME_NAMES = frozenset("aside footer menu nav navbar navigation sidebar".split())
LAYOUT_KEYWORDS = frozenset(
    "container content layout main page site wrap wrapper".split()
)

# Matches a comment, declaration or tag. Unterminated markup consumes the rest of the input to avoid rescanning.
MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?|<[!?/][^>]*+>?""",
    re.S,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|(?<!-)visibility\s*:\s*hidden", re.I
)
# Matches a decimal character reference. Eight digits already exceed the Unicode range, so the rest can be dropped.
NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
PUNCTUATION_PATTERN = re.compile("[.,;:!?…。，、；：！？،।]")

# Fraction of a container's score propagated to its parent container.
SCORE_DECAY = 0.1
# Weights for paths outside the page's article or main element, and outside the title's scope.
OUTSIDE_ARTICLE_WEIGHT = 0.01
OUTSIDE_TITLE_SCOPE_WEIGHT = 0.25
# Weights for paths through an element with a boilerplate name or an ambiguous name.
BOILERPLATE_WEIGHT = 0.003
AMBIGUOUS_WEIGHT = 0.1
# Fraction of the parent's score inherited by repeated siblings with the same name, such as comments and teasers.
RECORD_SHARE = 0.25
# The score of a single letter. A page whose best path scores less has no article.
MIN_SCORE = 1.0
SLICE_BYTES = 4 << 20


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    path: int
    parent: "_Element | None" = None
    block: "_Element | None" = None
    container: "_Element | None" = None
    article: "_Element | None" = None
    leaf: "_Element | None" = None
    home: "_Element | None" = None
    own_weight: float = 1.0
    weight: float = 1.0
    unread: bool = False
    named: bool = False
    is_record: bool = False
    in_story: bool = False
    has_title: bool = False
    may_wrap: bool = False
    holds_frame: bool = False
    chars: int = 0


@dataclass(slots=True, eq=False)
class _TextRun:
    """Contiguous text on a single line and tag path. ``raw`` preserves the original whitespace."""

    element: _Element
    line: int
    raw: str
    text: str
    link_chars: int


class _ParsedPage:
    """A page parsed into elements and text runs. Tolerates unclosed and unmatched tags, as browsers do."""

    def __init__(self, html: str):
        root = _Element("", 0)
        root.block = root.container = root.leaf = root.home = root
        self.elements = [root]
        self.stack = [root]
        self.open_tags = Counter()
        self.paths: dict[tuple, int] = {}
        self.runs: list[_TextRun] = []
        self.parts: list[str] = []
        self.leaf = root
        self.line = self.link_chars = position = 0
        while match := MARKUP_PATTERN.search(html, position):
            self._text(html[position : match.start()])
            position = match.end()
            tag = (match[2] or "").lower()
            if match[1]:
                self._close(tag)
            elif tag in RAW_TEXT_TAGS and not match[3].endswith("/"):
                end_tag = re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.I).search(
                    html, position
                )
                position = end_tag.end()
            elif tag and tag not in ("html", "head"):
                self._open(tag, match[3])
        self._text(html[position:])
        self._end_block()

    def _text(self, raw: str) -> None:
        if raw and not self.stack[-1].unread:
            if self.stack[-1].leaf is not self.leaf and not raw.isspace():
                self._end_run()
                self.leaf = self.stack[-1].leaf
            self.parts.append(
                text := unescape(
                    NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", raw) if "&#" in raw else raw
                )
            )
            self.link_chars += len(text) if self.open_tags["a"] else 0

    def _end_run(self) -> None:
        if self.parts and (text := " ".join((raw := "".join(self.parts)).split())):
            self.runs.append(
                _TextRun(
                    self.leaf, self.line, raw, text, min(self.link_chars, len(text))
                )
            )
        self.parts, self.link_chars = [], 0

    def _end_block(self) -> None:
        self._end_run()
        self.line += 1

    def _open(self, tag: str, attribute_text: str) -> None:
        if tag in BLOCK_TAGS or tag == "br":
            self._end_block()
        if tag in BLOCK_TAGS:
            while (
                block_tag := self.stack[-1].block.tag
            ) == "p" or block_tag in IMPLICIT_CLOSE_TAGS.get(tag, ()):
                self._close(block_tag)
        elif tag == "a" == self.stack[-1].tag:
            self._close(tag)
        if tag in VOID_TAGS or (
            attribute_text.endswith("/") and tag not in BLOCK_TAGS and tag != "a"
        ):
            return
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in ATTRIBUTE_PATTERN.findall(attribute_text)
        }
        if tag == "a" and "href" not in attributes:
            return
        names = STATE_CLASS_PATTERN.sub(
            "", f"{attributes.get('class', '')} {attributes.get('role', '')}"
        )
        tokens = _words(names)
        id_tokens = _words(attributes.get("id", ""))
        # Heading and section IDs are usually derived from the title, so they do not indicate the element's role.
        if tag not in HEADING_TAGS and (
            tag != "section" or id_tokens <= FURNITURE_WORDS | {tag}
        ):
            tokens |= id_tokens
        is_hidden = "hidden" in attributes or bool(
            "style" in attributes and HIDDEN_STYLE_PATTERN.search(attributes["style"])
        )

        parent = self.stack[-1]
        element = _Element(
            tag,
            self.paths.setdefault((parent.path, tag, tokens), len(self.paths) + 1),
            parent,
        )
        element.block = element if tag in BLOCK_TAGS else parent.block
        element.container = element if tag in CONTAINER_TAGS else parent.container
        element.article = (
            element
            if tag in ("article", "main") or attributes.get("role") == "main"
            else parent.article
        )
        element.unread, element.named = (
            parent.unread or is_hidden or tag in IGNORED_TAGS,
            bool(tokens),
        )
        # Inside code blocks, names such as "comment" are syntax highlighting classes.
        if tag != "body" and not (self.open_tags["pre"] or self.open_tags["code"]):
            element.in_story = parent.in_story or bool(
                element.article or tokens & ARTICLE_KEYWORDS
            )
            is_page_header = (
                (tag == "header" or "header" in tokens)
                and tag in CONTAINER_TAGS
                and not element.in_story
            )
            # Treat a nested article as a comment on the outer article.
            is_nested_article = tag == "article" and self.open_tags[tag] > 0
            if (
                is_page_header
                or is_nested_article
                or tag in FURNITURE
                or tokens & FURNITURE_WORDS
            ):
                element.own_weight = BOILERPLATE_WEIGHT
                element.may_wrap = tag == "form" or (
                    tag == "div"
                    and "sidebar" in tokens
                    and bool(tokens & LAYOUT_KEYWORDS)
                )
                parent.holds_frame |= tag in PAGE_CHROME_NAMES or bool(
                    tokens & PAGE_CHROME_NAMES
                )
            elif (
                tag in BLOCK_TAGS
                and tokens & DOUBTFUL_WORDS
                and ARTICLE_KEYWORDS.isdisjoint([tag, *names.split()])
            ):
                element.own_weight = AMBIGUOUS_WEIGHT
        # Text in inline formatting tags is attributed to the enclosing block's path.
        element.leaf = (
            element if tag in BLOCK_TAGS or element.own_weight < 1 else parent.leaf
        )
        element.has_title = tag in ("h1", "main")
        self.elements.append(element)
        self.stack.append(element)
        self.open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        target_depth = self.open_tags[tag] - 1
        while 0 <= target_depth < self.open_tags[tag]:
            if self.stack[-1].tag in BLOCK_TAGS:
                self._end_block()
            self.open_tags[self.stack.pop().tag] -= 1

    def weigh(self) -> None:
        """Assign each element its path weight and its scoring scope (``home``), within which the best score is shared.

        An element containing the title and most of the text is treated as a wrapper and is not penalized, regardless of
        its name. The same applies to a form or layout container that contains a menu, sidebar or footer.
        """
        for run in self.runs:
            run.element.chars += len(run.text) - run.link_chars
        root, *elements = self.elements
        for element in reversed(elements):
            is_boilerplate = element.own_weight == BOILERPLATE_WEIGHT
            element.has_title &= element.tag != "header" or not is_boilerplate
            if element.has_title or not is_boilerplate:
                element.parent.chars += element.chars
                element.parent.has_title |= element.has_title
            element.parent.holds_frame |= element.holds_frame
        sibling_counts = Counter(
            (node.parent, node.path)
            for node in elements
            if node.tag == "div" and node.named
        )
        for element in elements:
            if (element.has_title and 2 * element.chars > root.chars) or (
                element.may_wrap and element.holds_frame
            ):
                element.own_weight = 1.0
            element.weight = element.parent.weight * element.own_weight
            element.is_record = sibling_counts[element.parent, element.path] > 1
            in_article = (
                element.article
                and element.article.tag == "article"
                and element.article is not element
            )
            starts_scope = (
                element.own_weight < 1
                or element.is_record
                or (element.tag in CONTAINER_TAGS and not in_article)
            )
            element.home = element if starts_scope else element.parent.home


def _words(names: str) -> frozenset[str]:
    return frozenset(map(str.lower, NAME_TOKEN_PATTERN.findall(names)))


def _find_title_scope(page: _ParsedPage) -> set[_Element]:
    """Return the smallest subtree around each title with over 10% of the page's text, or all elements if none exists."""
    root, *elements = page.elements
    title_lengths = {
        run.element: len(run.text)
        for run in page.runs
        if run.element.tag == "h1" and run.element.weight == 1
    }
    scope = set()
    for element in reversed(elements):
        if (
            element in title_lengths
            and 10 * (element.chars - title_lengths[element]) > root.chars
        ):
            scope.add(element)
        elif element in title_lengths:
            title_lengths[element.parent] = title_lengths[element]
    scope = scope or {root}
    for element in elements:
        if element.parent in scope:
            scope.add(element)
    return scope


def fuse_path_ratios(
    lengths: Sequence[int], non_link_chars: int, marks: int, num_scopes: int
) -> float:
    """Return the geometric mean of a path's non-link text per run, punctuation per run and non-link text per scope.

    Short runs count fractionally, so that a line such as "Yes." does not halve the ratios.
    """
    effective_runs = sum(lengths) ** 2 / sum(length**2 for length in lengths)
    return math.cbrt(
        non_link_chars
        / effective_runs
        * (1 + marks / effective_runs)
        * non_link_chars
        / num_scopes
    )


def _score_paths(page: _ParsedPage) -> tuple[dict[_Element, float], dict[int, float]]:
    """Return weighted path scores per leaf (with the maximum per scope) and the non-link text ratio per path."""
    runs_by_path = defaultdict(list)
    for run in page.runs:
        runs_by_path[run.element.path].append(run)
    has_article = any(
        run.element.article and run.element.weight > BOILERPLATE_WEIGHT
        for run in page.runs
    )
    scores = defaultdict(float)
    non_link_ratios = {}
    title_scope = _find_title_scope(page)
    for path, runs in runs_by_path.items():
        scopes = {run.element: run.element.home for run in runs}
        if len(scopes) > 1 and all(
            element is scope for element, scope in scopes.items()
        ):
            # Treat containers that each hold text directly as paragraphs of their parent container.
            scopes = {element: element.parent.home for element in scopes}
        lengths = [len(run.text) for run in runs]
        non_link_chars = sum(lengths) - sum(run.link_chars for run in runs)
        punctuation_count = sum(
            len(PUNCTUATION_PATTERN.findall(run.text)) for run in runs
        )
        path_score = fuse_path_ratios(
            lengths, non_link_chars, punctuation_count, len(set(scopes.values()))
        )
        for element, scope in scopes.items():
            weight = element.weight * (
                OUTSIDE_ARTICLE_WEIGHT if has_article and not element.article else 1.0
            )
            score = (
                path_score
                * weight
                * (1.0 if element in title_scope else OUTSIDE_TITLE_SCOPE_WEIGHT)
            )
            for node in (element, scope):
                scores[node] = max(scores[node], score)
        non_link_ratios[path] = non_link_chars / sum(lengths)
    return scores, non_link_ratios


def _smooth_scores(
    page: _ParsedPage, scores: dict[_Element, float]
) -> dict[_Element, float]:
    """Return the best nearby score for each element. A score applies throughout its scope and decays outside it."""
    smoothed = dict.fromkeys(page.elements, 0.0) | scores
    for element in reversed(page.elements[1:]):
        decay = SCORE_DECAY if element.tag in CONTAINER_TAGS else 1.0
        smoothed[element.parent] = max(
            smoothed[element.parent], smoothed[element] * decay
        )
    for element in page.elements[1:]:
        inherited_fraction = element.own_weight * (
            RECORD_SHARE if element.is_record else 1.0
        )
        smoothed[element] = max(
            smoothed[element], smoothed[element.parent] * inherited_fraction
        )
    return smoothed


def _select_content_runs(page: _ParsedPage, threshold: float) -> list[_TextRun]:
    """Select the core runs that meet the threshold, plus borderline runs between the title and the last core run."""
    scores, non_link_ratios = _score_paths(page)
    smoothed = _smooth_scores(page, scores)
    cutoff = threshold * max([MIN_SCORE, *scores.values()])

    def is_link(run: _TextRun) -> bool:
        return non_link_ratios[run.element.path] < 0.5 and 2 * run.link_chars > len(
            run.text
        )

    if not (
        core_runs := [
            run
            for run in page.runs
            if smoothed[run.element] >= cutoff and not is_link(run)
        ]
    ):
        return []
    min_weight = (
        threshold * max(core_runs, key=lambda run: scores[run.element]).element.weight
    )
    eligible = {element for element in scores if element.weight >= min_weight}
    candidates = [
        run
        for run in page.runs
        if smoothed[run.element]
        >= cutoff * (SCORE_DECAY if run.element in eligible else 1)
    ]
    title_lines = [
        run.line
        for run in candidates
        if run.element.tag == "h1" and run.line < core_runs[0].line
    ]
    first_line = max(title_lines, default=core_runs[0].line)
    last_line = core_runs[-1].line

    content_runs = []
    precedes_content = False
    next_link_container = None
    for run in reversed(candidates):
        element = run.element
        is_content = first_line <= run.line <= last_line and not is_link(run)
        if element.tag in HEADING_TAGS:
            # Keep or drop a heading based on what follows it.
            precedes_links = (
                next_link_container is element.container and element.tag != "h1"
            )
            is_content = (is_content and not precedes_links) or precedes_content
        if is_content:
            content_runs.append(run)
        precedes_content = is_content
        next_link_container = element.container if is_link(run) else None
    return content_runs[::-1]


def main_text(html: str, threshold: float = 0.5) -> str:
    """Extract text whose smoothed score is at least ``threshold`` times the page's best score, one block per line."""
    page = _ParsedPage(html)
    page.weigh()
    lines = groupby(_select_content_runs(page, threshold), key=lambda run: run.line)
    return "\n".join(
        " ".join("".join(run.raw for run in runs).split()) for _, runs in lines
    )


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from ``html`` for each row.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    A ``<br>`` also ends a block. Null and boilerplate-only pages produce an empty string. Pages are parsed in full,
    regardless of length or nesting depth.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            raw_pages = batch["text"].cast(pa.binary()).to_pylist()
            texts = [
                main_text(raw_page.decode(errors="replace"), threshold)
                for raw_page in raw_pages
            ]
            yield pa.record_batch(
                [batch["page_id"], batch["url"], texts], schema=batch.schema
            )

    html_pages = pages.select("page_id", "url", null_to_empty("html").alias("text"))
    return html_pages.mapInArrow(extract_batches, html_pages.schema)
