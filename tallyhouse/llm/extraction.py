"""Extract the main text of web pages with a two-pass, rule-based block classifier (after Pomikálek, 2011).

The first pass classifies each block independently by its length, stop word density and link density.
The second labels blocks that are too short to classify based on their nearest classified neighbours.

Markup is also used. Elements marked as menus, adverts or comments are boilerplate regardless of their text.
If an article is marked, the rest of the page is boilerplate and the article boundaries count as good neighbours,
which preserves tables and text in unsupported languages. Otherwise, the run of similar sibling elements with the
most prose is classified with the article rules, and the surrounding blocks with the full rules.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import Enum
from html.parser import HTMLParser
from itertools import compress, count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.rows import Columns, annotate, text_of, wrapped

# The most common function words in English, French, German and Spanish, two lines per language.
STOP_WORDS = frozenset(
    """a an and are as at be been but by can for from had has have he her his i if in is it its not of on or
    our she so that the their there they this to was we were what when which who will with would you
    au aux avec ce ces dans de des du elle en est et il ils je la le les mais ne nous ou par pas plus pour
    que qui sa se ses son sont sur un une vous à été
    aber als auch auf aus bei das dass dem den der die ein eine einer er es für hat ich im ist mit nach nicht
    oder sich sie sind und von war wie wir wird zu zum
    al como con del el ella esta este fue ha las lo los más no o para pero por sin su sus
    también una y ya""".split()
)

_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_SIBLING_TAGS = frozenset("a dd dt li option td th tr".split())

# Tags, roles and class name tokens that identify boilerplate or article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog disclaimer footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies search share sidebar signup social sponsor
    sponsored subscribe toolbar widget""".split()
)
_ARTICLE_NAMES = re.compile(
    r"(article|entry|main|post|story)([-_]?(body|content|text))?"
)
_STATE_NAMES = re.compile(
    r"(category|has|is|no|tag|with)[-_]|.*[-_](closed|disabled|enabled|open)$"
)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_TRUNCATED_TAG = re.compile(r"<(?:[a-zA-Z/!][^<>]*)?\Z")


class Label(Enum):
    GOOD = "good"
    NEARLY_GOOD = "nearly good"
    SHORT = "short"
    BAD = "bad"


class ElementContext(NamedTuple):
    """Context that a text node inherits from its ancestor elements.

    `main` is set inside the page's main region or an article, and `article` only inside an article.
    `element` identifies the innermost block element, and `family` groups it with siblings of the same tag and class.
    """

    unseen: bool = False
    furniture: bool = False
    main: bool = False
    article: bool = False
    heading: bool = False
    link: bool = False
    element: int = 0
    family: tuple[int, str, str | None] | None = None


class Block(NamedTuple):
    text: str
    link_density: float
    setting: ElementContext


@dataclass(frozen=True)
class BlockRules:
    """Block classification rules. Lengths are in characters; densities are fractions of words or characters."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    max_link_density: float = 0.3
    max_article_link_density: float = 0.8
    stop_words: frozenset[str] = STOP_WORDS

    def main_text(self, html: str) -> str:
        blocks = [block for block in split_blocks(html) if not block.setting.furniture]
        if article := _select_article_blocks(blocks):
            content = compress(
                article,
                classify_by_context(
                    [self.first_label(block, True) for block in article],
                    edge=Label.GOOD,
                ),
            )
        else:
            content = compress(
                blocks,
                classify_by_context(
                    self._labels_without_article(blocks), edge=Label.BAD
                ),
            )
        return " ".join(block.text for block in content)

    def _labels_without_article(self, blocks: Sequence[Block]) -> list[Label]:
        labels = [self.first_label(block, False) for block in blocks]
        prose_lengths = Counter()
        for block, label in zip(blocks, labels, strict=True):
            if label in (Label.GOOD, Label.NEARLY_GOOD):
                prose_lengths[block.setting.family] += len(block.text)
        best_group = max(prose_lengths, key=prose_lengths.get, default=None)
        group_indices = [
            i
            for i, block in enumerate(blocks)
            if best_group and block.setting.family == best_group
        ]
        for i, block in enumerate(blocks if group_indices else ()):
            if group_indices[0] <= i <= group_indices[-1]:
                labels[i] = self.first_label(block, True)
            elif labels[i] is Label.NEARLY_GOOD and not (
                block.setting.heading and i < group_indices[0]
            ):
                labels[i] = Label.SHORT
        if Label.GOOD in labels:
            return labels
        return [Label.GOOD if label is Label.NEARLY_GOOD else label for label in labels]

    def first_label(self, block: Block, in_article: bool) -> Label:
        """Return a block's first-pass label. In an article, low stop word density leaves it undecided, not bad."""
        if block.link_density > (
            self.max_article_link_density if in_article else self.max_link_density
        ):
            return (
                Label.NEARLY_GOOD if in_article and block.setting.heading else Label.BAD
            )
        if len(block.text) < self.short_length:
            return (
                Label.NEARLY_GOOD
                if in_article or block.setting.heading
                else Label.SHORT
            )
        words = block.text.lower().split()
        density = sum(map(self.stop_words.__contains__, words)) / len(words)
        if density >= self.high_stop_density and len(block.text) >= self.long_length:
            return Label.GOOD
        return (
            Label.NEARLY_GOOD
            if in_article or density >= self.low_stop_density
            else Label.BAD
        )


def extract_main_text(
    pages: DataFrame, html_column: str = "html", rules: BlockRules | None = None
) -> DataFrame:
    """Replace the HTML column with a `text` column containing each page's main text.

    Character references are decoded, whitespace within a block is collapsed, and content blocks are joined with a
    single space in page order. Null or empty HTML and boilerplate-only pages produce an empty string.
    Unclosed and unmatched tags are tolerated, and a truncated tag at the end of the page is dropped. Each page is
    processed independently and in full, so there is no shuffle and duplicate rows are preserved. Other columns pass
    through, including nulls; an existing `text` column is replaced. Empty input produces no rows.
    """
    rules = rules or BlockRules()

    def extract_batch(part: pa.RecordBatch) -> Columns:
        return {"text": [rules.main_text(html) for html in part["text"].to_pylist()]}

    return annotate(
        wrapped(pages, text_of(html_column), leave_out=html_column),
        extract_batch,
        "text string",
    )


def _select_article_blocks(blocks: Sequence[Block]) -> list[Block]:
    """Return the article blocks, or the whole main region if the articles are short enough to be just teasers."""
    main = [block for block in blocks if block.setting.main]
    article = [block for block in main if block.setting.article]
    return (
        article
        if 4 * sum(len(b.text) for b in article) >= sum(len(b.text) for b in main)
        else main
    )


def classify_by_context(labels: Sequence[Label], edge: Label) -> list[bool]:
    """Return the second-pass mask of blocks to keep, using `edge` as the label beyond both ends of the sequence.

    A nearly good block is kept if its nearest classified neighbour on either side is good. A short block requires
    good neighbours on both sides, where retained nearly good blocks count as good.
    """
    for undecided, combine in ((Label.NEARLY_GOOD, any), (Label.SHORT, all)):
        sides = zip(
            _follows_good(labels, edge),
            reversed(_follows_good(reversed(labels), edge)),
            strict=True,
        )
        labels = [
            (
                (Label.GOOD if combine(neighbours) else Label.BAD)
                if label is undecided
                else label
            )
            for label, neighbours in zip(labels, sides, strict=True)
        ]
    return [label is Label.GOOD for label in labels]


def _follows_good(labels: Iterable[Label], last_decided: Label) -> list[bool]:
    flags = []
    for label in labels:
        flags.append(last_decided is Label.GOOD)
        if label is Label.GOOD or label is Label.BAD:
            last_decided = label
    return flags


def split_blocks(html: str) -> list[Block]:
    """Split a page's visible text at block element boundaries."""
    parser = _BlockParser()
    parser.feed(_TRUNCATED_TAG.sub("", html))
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [("", ElementContext())]
        self._depths: Counter[str] = Counter()
        self._numbers = count(1)
        self._parts: list[str] = []
        self._linked = 0
        self._setting = ElementContext()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.handle_endtag("p")
        elif tag == "br":
            self.handle_data(" ")
        if tag in _SIBLING_TAGS and self._open[-1][0] == tag:
            self.handle_endtag(tag)
        if tag not in _VOID_TAGS:
            self._open.append(
                (
                    tag,
                    _derive_child_context(
                        self._open[-1][1], tag, dict(attrs), next(self._numbers)
                    ),
                )
            )
            self._depths[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        closed_tag = None
        while self._depths.get(tag) and closed_tag != tag:
            closed_tag = self._open.pop()[0]
            self._depths[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        context = self._open[-1][1]
        if context.unseen:
            return
        if (
            context.furniture != self._setting.furniture
            or context.main != self._setting.main
        ):
            self.end_block()
        self._setting = context
        self._parts.append(data)
        if context.link:
            self._linked += sum(map(len, data.split()))

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if words := "".join(self._parts).split():
            text = " ".join(words)
            self.blocks.append(
                Block(text, self._linked / (len(text) - len(words) + 1), self._setting)
            )
        self._parts, self._linked = [], 0


def _derive_child_context(
    parent: ElementContext, tag: str, attributes: dict[str, str | None], element_id: int
) -> ElementContext:
    """Derive the context for an element's content from its tag, attributes and parent context."""
    is_hidden = parent.unseen or tag in _NON_CONTENT_TAGS
    is_boilerplate = (
        parent.furniture
        or tag in _BOILERPLATE_TAGS
        or (tag == "header" and not parent.main)
    )
    in_main = parent.main or tag in ("article", "main")
    in_article = parent.article or tag == "article"
    if attributes and tag not in ("html", "body"):
        is_hidden = (
            is_hidden
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
        )
        for name in " ".join(
            attributes.get(key) or "" for key in ("class", "id", "role", "itemprop")
        ).split():
            tokens = {token.lower() for token in _NAME_PARTS.findall(name)}
            has_boilerplate_name = not tokens.isdisjoint(_BOILERPLATE_NAMES) or (
                "header" in tokens and not in_main
            )
            is_boilerplate = is_boilerplate or (
                has_boilerplate_name and not _STATE_NAMES.match(name)
            )
            if article_match := _ARTICLE_NAMES.fullmatch(name.lower()):
                in_main = True
                in_article = in_article or article_match[1] != "main"
    in_link = parent.link or (tag == "a" and "href" in attributes)
    block_id = parent.element
    sibling_key = parent.family
    if tag in _BLOCK_TAGS and tag not in ("html", "body"):
        block_id = element_id
        sibling_key = (
            (parent.element, tag, attributes.get("class")) if parent.element else None
        )
    # Some sites wrap the whole page in a form, or in a layout element named after its sidebar.
    is_boilerplate = is_boilerplate and tag != "main"
    return ElementContext(
        is_hidden,
        is_boilerplate,
        in_main,
        in_article,
        parent.heading or tag in _HEADINGS,
        in_link,
        block_id,
        sibling_key,
    )
