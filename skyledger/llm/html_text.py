"""Extract main text from HTML with a two-pass block classifier (based on Pomikálek, 2011)."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from itertools import accumulate, count
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he her his i in is it its not of on or she
    that the their there they this to was we were which will with would you
    als am auch auf aus bei das dass dem den der des die ein eine er es für hat im ist mit nach
    nicht sich sie sind und von war wie wird zu
    à au aux avec ce dans de des du elle en est et il la le les mais ne nous ou par pas plus pour
    que qui se sont sur un une
    al como con del el las lo los más no para pero por su sus una y
    """.split())

# Block-level elements, void elements, and elements whose content is never displayed.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section
    summary table td th tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_SIBLING_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

# Tags, and words in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs complementary consent
    contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies share social sponsor sponsored
    subscribe""".split()
)
# These also appear on content wrappers, as in `content-sidebar-wrap` and `comments-open`.
_AMBIGUOUS_NAMES = frozenset("comment comments sidebar widget".split())
# Classes such as `has-sidebar` describe the surrounding layout, not the element itself.
_LAYOUT_WORDS = frozenset("category has no tag with".split())
# Matches lower, upper, title or camel case names, but not parts of generated ids such as `5ad3f`.
_NAME = re.compile(r"(?<![^\W_])([A-Za-z][a-z]+(?:[A-Z][a-z]+)*|[A-Z]+)\d*(?![^\W_])")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Page regions, ordered from least to most likely to contain the main text.
_CHROME, _PAGE, _MAIN, _ARTICLE = range(4)
_GOOD = "good"
_BAD = "bad"
_NEAR_GOOD = "near good"
_SHORT = "short"

# Boilerplate confidence scores, which accumulate across nested elements.
_UNMARKED, _FORM, _DOUBTFUL, _SURE = 0, 1, 2, inf


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first classification pass. Lengths are in characters."""

    short_length: int = 70
    long_length: int = 150
    low_stop_words: float = 0.08
    high_stop_words: float = 0.16
    max_link_density: float = 0.5
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(
    pages: DataFrame, rules: BlockRules = BlockRules(), output: str = "text"
) -> DataFrame:
    """Add each page's main text: its `html` without markup, menus, ads, notices and comments.

    The first pass classifies each block by its length, stop-word density, link density and ancestor
    elements. The second resolves uncertain blocks using the nearest good or bad block on each side.
    HTML entities are decoded, whitespace is collapsed, and the good blocks are joined with single
    spaces in document order. If a page yields no text because a form or layout wrapper encloses its
    title, it is parsed again without treating those elements as boilerplate. No shuffle is needed.

    `output` replaces any column of that name; all others pass through, including nulls. Null or
    empty HTML, or a page without content, gives an empty string. Long pages are never truncated,
    unclosed tags are closed with their parents, and rows are processed independently. Empty input
    gives empty output.
    """

    @F.arrow_udf("string")
    def extract(sources: pa.Array) -> pa.Array:
        pages_html = (
            (source.as_py() or b"").decode(errors="replace") for source in sources
        )
        return pa.array(
            [extract_page_text(html, rules) for html in pages_html], pa.string()
        )

    return pages.withColumn(output, extract(F.col("html").cast("binary")))


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text from a single page."""
    segmenter = _Segmenter()
    text = _join_content_blocks(segmenter.blocks_of(html), rules)
    if not text and (wrapper_ids := segmenter.wrappers()):
        return _join_content_blocks(_Segmenter(wrapper_ids).blocks_of(html), rules)
    return text


class _Block(NamedTuple):
    text: str
    link_density: float
    tag: str
    region: int
    article: int | None


def _join_content_blocks(blocks: list[_Block], rules: BlockRules) -> str:
    labels = [_classify_block(block, rules) for block in blocks]
    best_region = max((block.region for block in blocks), default=_PAGE)
    candidates = [
        (block, label)
        for block, label in zip(blocks, labels)
        if block.region == best_region
    ]
    # Restrict to the article or main region, unless it is only a teaser and the prose is elsewhere.
    restrict_to_region = best_region > _PAGE and (
        _GOOD not in labels
        or any(label == _GOOD or block.tag == "h1" for block, label in candidates)
    )
    if restrict_to_region:
        blocks, labels = zip(*_select_main_articles(candidates))
    content_mask = _classify_by_context(
        labels, beyond=_GOOD if restrict_to_region else _BAD
    )
    return " ".join(
        block.text for block, is_content in zip(blocks, content_mask) if is_content
    )


def _select_main_articles(
    labelled: list[tuple[_Block, str]],
) -> list[tuple[_Block, str]]:
    """Drop articles without an `h1` as teasers or comments if another has an `h1` and prose."""
    titled_articles = {block.article for block, _ in labelled if block.tag == "h1"}
    if not any(
        label == _GOOD and block.article in titled_articles for block, label in labelled
    ):
        return labelled
    return [
        (block, label) for block, label in labelled if block.article in titled_articles
    ]


def _classify_block(block: _Block, rules: BlockRules) -> str:
    if block.region == _CHROME or block.link_density > rules.max_link_density:
        return _BAD
    has_content_markup = block.region > _PAGE or block.tag in _HEADINGS
    if len(block.text) < rules.short_length:
        return _NEAR_GOOD if has_content_markup else _SHORT
    words = block.text.lower().split(" ")
    stop_word_density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    if (
        stop_word_density >= rules.high_stop_words
        and len(block.text) >= rules.long_length
    ):
        return _GOOD
    return (
        _NEAR_GOOD
        if has_content_markup or stop_word_density >= rules.low_stop_words
        else _BAD
    )


def _classify_by_context(labels: list[str], beyond: str) -> list[bool]:
    """Return whether each block is content, using the nearest good or bad block on each side.

    A near-good block needs one of those two to be good, and a short block needs both.
    """

    def forward_fill(previous: str, label: str) -> str:
        return label if label in (_GOOD, _BAD) else previous

    prev_labels = accumulate(labels, forward_fill, initial=beyond)
    next_labels = list(accumulate(reversed(labels), forward_fill, initial=beyond))[
        -2::-1
    ]
    min_good_neighbours = {_GOOD: 0, _NEAR_GOOD: 1, _SHORT: 2}
    return [
        label != _BAD and neighbours.count(_GOOD) >= min_good_neighbours[label]
        for label, *neighbours in zip(labels, prev_labels, next_labels)
    ]


class _Element(NamedTuple):
    """An open element and the state it inherits from its ancestors."""

    tag: str = ""
    block_tag: str = ""
    region: int = _PAGE
    in_link: bool = False
    unseen: bool = False
    marks: float = _UNMARKED
    article: int | None = None
    number: int | None = None
    parent: _Element | None = None


class _Segmenter(HTMLParser):
    """Splits a page into visible text blocks. `wrapper_ids` lists layout elements by `number`."""

    def __init__(self, wrapper_ids: Collection[int] = ()):
        super().__init__()
        self._open = [_Element()]
        self._n_open = Counter()
        self._numbers = count()
        self._blocks = []
        self._texts = []
        self._link_chars = 0
        self._wrappers = wrapper_ids
        self._landmark = _Element(marks=_SURE)

    def blocks_of(self, html: str) -> list[_Block]:
        # Browsers treat `<![` as the start of a comment, but the parser would reject it.
        self.feed(html.replace("<![", "<! ["))
        self.close()
        self._end_block()
        return self._blocks

    def wrappers(self) -> set[int]:
        """Return the ids of elements wrapping the lowest-scoring title, or an article in a form."""
        wrapper_ids, element = set(), self._landmark
        while element.marks and element.parent:
            wrapper_ids.add(element.number)
            element = element.parent
        return wrapper_ids

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self._end_block()
            enclosing_tag = self._open[-1].block_tag
            if (
                enclosing_tag == "p"
                or enclosing_tag == tag
                and tag in _SIBLING_CLOSED_TAGS
            ):
                self.handle_endtag(enclosing_tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        element = self._opened(tag, {name: value or "" for name, value in attrs})
        is_landmark = tag == "h1" or (element.marks == _FORM and tag == "article")
        if is_landmark and element.marks < self._landmark.marks:
            self._landmark = element
        self._open.append(element)
        self._n_open[tag] += 1

    def handle_endtag(self, tag):
        if not self._n_open[tag]:
            return
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1].tag in _BLOCK_TAGS and not self._open[-2].unseen:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1

    def handle_data(self, data):
        element = self._open[-1]
        if not element.unseen:
            self._texts.append(data)
            self._link_chars += len(data.strip()) if element.in_link else 0

    def _opened(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent = self._open[-1]
        element_id = next(self._numbers)
        tag_and_role = tag, attributes.get("role", "").lower()
        if "main" in tag_and_role:
            score = _UNMARKED
            region = max(parent.region, _MAIN)
        else:
            own_score = (
                _SURE
                if parent.marks == _SURE
                else _boilerplate_score(tag, attributes, parent.region)
            )
            score = parent.marks + (
                _UNMARKED
                if own_score < _SURE and element_id in self._wrappers
                else own_score
            )
            region = (
                _CHROME
                if score
                else _ARTICLE if "article" in tag_and_role else parent.region
            )
        hidden = (
            parent.unseen
            or tag in _INVISIBLE_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style", "").lower()))
            or (region == _CHROME != parent.region and tag not in _BLOCK_TAGS)
        )
        block_tag = tag if tag in _BLOCK_TAGS else parent.block_tag
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        article = element_id if "article" in tag_and_role else parent.article
        return _Element(
            tag, block_tag, region, in_link, hidden, score, article, element_id, parent
        )

    def _end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            element = self._open[-1]
            link_density = self._link_chars / len(text)
            context = element.block_tag, element.region, element.article
            self._blocks.append(_Block(text, link_density, *context))
        self._texts, self._link_chars = [], 0


def _boilerplate_score(
    tag: str, attributes: dict[str, str], parent_region: int
) -> float:
    """Score how likely an element is to be boilerplate from its own tag, class, id and role."""
    if tag in ("html", "body"):
        return _UNMARKED
    tokens = _tokenize_class_names(
        " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    )
    # Only page-level headers are boilerplate; a header inside the content contains its title.
    is_page_header = parent_region == _PAGE and (tag == "header" or "header" in tokens)
    if is_page_header or tag in _BOILERPLATE_TAGS or tokens & _BOILERPLATE_NAMES:
        return _SURE
    if tokens & _AMBIGUOUS_NAMES:
        return _DOUBTFUL
    return _FORM if tag == "form" else _UNMARKED


@lru_cache(maxsize=256)
def _tokenize_class_names(classes: str) -> frozenset[str]:
    """Split class names into lowercase tokens, skipping those that describe the layout."""
    tokens = set()
    for class_name in classes.split():
        words = [
            word.lower()
            for word in _NAME_WORD.findall(" ".join(_NAME.findall(class_name)))
        ]
        if _LAYOUT_WORDS.isdisjoint(words[:-1]):
            tokens.update(words)
    return frozenset(tokens)
