"""Extract text, markup and page-structure features for each block of a page."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Hashable, Sequence
from typing import NamedTuple

from tillhouse.llm.html_blocks import TEXT_TAGS, Block, Element

# Tags and ARIA roles that explicitly mark boilerplate or main content.
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog aside banner complementary contentinfo dialog footer menu menubar nav
    navigation search toolbar""".split()
)
_LANDMARK_ROLES = frozenset(["article", "articleBody", "main"])

# Class and id tokens that suggest boilerplate or main content.
_DISCUSSION_NAMES = frozenset(
    "comment commentlist comments discussion disqus replies reply respond responses".split()
)
_BOILERPLATE_NAMES = _DISCUSSION_NAMES.union(
    """ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb
    breadcrumbs byline consent cookie cookies copyright foot footer form gdpr legal login masthead
    menu modal nav navbar navigation newsletter notice overlay pager pagination popular popup promo
    recommended related share sharing side sidebar signup social sponsor sponsored subscribe tags
    teaser toolbar topbar trending widget""".split()
)
_CONTENT_NAMES = frozenset("article content entry main post prose story".split())

_PAGE_TAGS = frozenset(["html", "body"])
_TEXT_AND_LIST_TAGS = TEXT_TAGS | {"dl", "ol", "ul"}

_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Names such as has-sidebar or tag-social describe a state or a topic, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_LEGAL_NOTICE_PATTERN = re.compile(
    "©|all rights reserved|cookies|privacy policy|terms of (?:use|service)"
)
_SENTENCE_ENDS = tuple(".!?。！？")
_FULL_PARAGRAPH_CHARS = 200

# Text that follows a headline outranks up to this many times as much text elsewhere.
_HEADLINE_WEIGHT = 5


class Features(NamedTuple):
    """A block's feature vector, with values in [0, 1]. Also used for classifier weights."""

    constant: float
    length: float
    ends_sentence: float
    link_share: float
    headline: float
    notice_wording: float
    in_furniture: float
    in_content: float
    outside_landmark: float
    in_main_region: float


class _Context(NamedTuple):
    """Markup signals from an element and its ancestors. ``furniture`` flags boilerplate."""

    furniture: bool = False
    content: bool = False
    landmark: bool = False
    article: Element | None = None


def extract_block_features(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> list[Features]:
    """Compute the features of each block in time linear in the page size."""
    contexts = _build_contexts(elements, blocks)
    candidates = [block for block in blocks if not contexts[block.element].furniture]
    landmark_blocks = _find_landmark_blocks(candidates, contexts)
    link_lengths = _totals(
        elements, blocks, lambda block: len(block.text) * block.link_share
    )
    main_region = _find_main_region(
        elements, landmark_blocks or candidates, contexts, link_lengths
    )
    return [
        Features(
            constant=1,
            length=min(1, len(block.text) / _FULL_PARAGRAPH_CHARS),
            ends_sentence=block.text.endswith(_SENTENCE_ENDS),
            link_share=block.link_share * (not _is_headline(block)),
            headline=_is_headline(block),
            notice_wording=not contexts[block.element].landmark
            and _is_legal_notice(block.text),
            in_furniture=contexts[block.element].furniture,
            in_content=contexts[block.element].content,
            outside_landmark=bool(landmark_blocks)
            and not contexts[block.element].landmark,
            in_main_region=block.element in main_region,
        )
        for block in blocks
    ]


def _is_headline(block: Block) -> bool:
    return block.element.box.tag == "h1"


def _is_legal_notice(text: str) -> bool:
    return len(text) <= _FULL_PARAGRAPH_CHARS and bool(
        _LEGAL_NOTICE_PATTERN.search(text.lower())
    )


def _non_link_text_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _extract_name_tokens(element: Element) -> frozenset[str]:
    if not element.attributes or element.tag in _PAGE_TAGS:
        return frozenset()
    # Ignore heading and paragraph ids, which are anchors generated from their text.
    element_id = "" if element.tag in TEXT_TAGS else element.attributes.get("id", "")
    names = _MODIFIER_CLASS_PATTERN.sub(
        "", f"{element.attributes.get('class', '')} {element_id}"
    )
    return frozenset(token.lower() for token in _NAME_TOKEN_PATTERN.findall(names))


def _totals(
    elements: Sequence[Element],
    blocks: Sequence[Block],
    metric: Callable[[Block], float],
) -> dict[Element, float]:
    """Sum ``metric`` over the blocks in each element's subtree."""
    totals = dict.fromkeys(elements, 0.0)
    for block in blocks:
        totals[block.element] += metric(block)
    for element in reversed(elements[1:]):
        totals[element.parent] += totals[element]
    return totals


def _find_content_wrappers(
    elements: Sequence[Element],
    blocks: Sequence[Block],
    name_tokens: dict[Element, frozenset[str]],
) -> set[Element]:
    """Find the elements that wrap the article and most of the non-link text.

    These are exempt from name-based boilerplate detection.
    """
    n_articles, main_ancestors = Counter(), set()
    for element in reversed(elements):
        is_discussion = not name_tokens[element].isdisjoint(_DISCUSSION_NAMES)
        n_articles[element] = (
            0 if is_discussion else n_articles[element] + (element.tag == "article")
        )
        n_articles[element.parent] += n_articles[element]
        if element.tag == "main" or element in main_ancestors:
            main_ancestors.update((element, element.parent))
    text_lengths, n_headlines = (
        _totals(elements, blocks, metric)
        for metric in (_non_link_text_length, _is_headline)
    )
    root = elements[0]
    return {
        element
        for element in elements
        if 2 * text_lengths[element] > text_lengths[root]
        if n_headlines[element]
        or element in main_ancestors
        or n_articles[element] == n_articles[root] == 1
    }


def _find_landmark_blocks(
    blocks: Sequence[Block], contexts: dict[Element, _Context]
) -> list[Block]:
    """Return the blocks inside landmarks, or an empty list if they look like teasers.

    They count as teasers when the headline and most of the text are outside the landmarks.
    """
    landmark_blocks = [block for block in blocks if contexts[block.element].landmark]
    headline_outside = any(map(_is_headline, blocks)) and not any(
        map(_is_headline, landmark_blocks)
    )
    most_text_outside = 2 * sum(map(_non_link_text_length, landmark_blocks)) < sum(
        map(_non_link_text_length, blocks)
    )
    return [] if headline_outside and most_text_outside else landmark_blocks


def _build_contexts(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> dict[Element, _Context]:
    name_tokens = {
        element: _extract_name_tokens(element) | {element.tag} for element in elements
    }
    wrappers = _find_content_wrappers(elements, blocks, name_tokens)
    contexts = {None: _Context()}
    for element in elements:
        parent_ctx = contexts[element.parent]
        tokens = name_tokens[element]
        roles = (
            element.tag,
            element.attributes.get("role"),
            element.attributes.get("itemprop"),
        )
        is_landmark = not _LANDMARK_ROLES.isdisjoint(roles)
        has_boilerplate_name = (
            tokens & _BOILERPLATE_NAMES or "header" in tokens and not parent_ctx.content
        )
        is_boilerplate = (
            not _BOILERPLATE_ROLES.isdisjoint(roles)
            or has_boilerplate_name
            and element not in wrappers
        )
        contexts[element] = _Context(
            furniture=parent_ctx.furniture or bool(is_boilerplate),
            content=parent_ctx.content
            or is_landmark
            or not tokens.isdisjoint(_CONTENT_NAMES),
            landmark=parent_ctx.landmark or is_landmark,
            article=parent_ctx.article or (element if "article" in roles else None),
        )
    return contexts


def _find_main_region(
    elements: Sequence[Element],
    blocks: Sequence[Block],
    contexts: dict[Element, _Context],
    link_lengths: dict[Element, float],
) -> set[Element]:
    """Return the elements in the main content region.

    Prefer the largest explicit article, then the inferred article container, then the sibling
    containers with the most text.
    """
    containers = {}
    for element in elements:
        is_container = element is element.box and element.tag not in _TEXT_AND_LIST_TAGS
        containers[element] = element if is_container else containers[element.parent]
    scores = Counter()
    headline_regions = set()
    after_headline = False
    for block in blocks:
        region = contexts[block.element].article or _sibling_group_key(
            containers[block.element]
        )
        scores[region] += _non_link_text_length(block)
        if after_headline:
            headline_regions.add(region)
        after_headline = _is_headline(block)
    for region in headline_regions:
        scores[region] *= _HEADLINE_WEIGHT
    best_region = max(scores, key=scores.get, default=None)
    main_elements = set()
    if best_region not in contexts or not contexts[best_region].article:
        candidate = _find_article_container(elements, blocks)
        # If the headline is the site name, the candidate wraps the whole page, menus included.
        # Detect that case by its share of the link text.
        if candidate and (
            contexts[candidate].landmark
            or 2 * link_lengths[candidate] <= link_lengths[elements[0]]
        ):
            best_region = candidate
    for element in elements:
        if element.parent in main_elements or best_region in (
            element,
            _sibling_group_key(element),
        ):
            main_elements.add(element)
    return main_elements


def _sibling_group_key(container: Element) -> Hashable:
    """Return a grouping key shared by sibling containers that hold parts of the same text."""
    if container.tag == "section" or container.attributes.get("class"):
        return container.parent, container.tag, container.attributes.get("class")
    return container


def _find_article_container(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> Element | None:
    """Find the deepest element below the body with a headline and enough of the non-link text."""
    n_headlines = _totals(elements, blocks, _is_headline)
    text_lengths = _totals(
        elements,
        [block for block in blocks if not _is_headline(block)],
        _non_link_text_length,
    )
    min_length = text_lengths[elements[0]] / _HEADLINE_WEIGHT
    candidates = (
        element
        for element in elements
        if n_headlines[element]
        and text_lengths[element] > min_length
        and element.tag not in _PAGE_TAGS
    )
    return max(candidates, key=lambda element: element.depth, default=None)
