"""Feature extraction for leaf text blocks, based on their ancestors, page position and text."""

import re
from collections import Counter, defaultdict
from collections.abc import Container, Iterator, Sequence
from itertools import accumulate, compress
from typing import NamedTuple

from civicgrid.llm.crf import SequenceItem
from civicgrid.llm.html_blocks import TextBlock, Element
from civicgrid.llm.page_parts import get_parts_for_tag
from civicgrid.session import register_module_by_value

register_module_by_value(__name__)

# Phrases that typically indicate boilerplate rather than article text.
CUE_PATTERNS = {
    "rights": r"©|\bcopyright\b|rights reserved|privacy policy|terms of (?:use|service)|impressum",
    "consent": r"\bcookies?\b|enable javascript",
    "appeal": r"\b(?:subscribe|newsletter|sign up|sign in|log in|follow us|share (?:this|on))\b",
    "advert": r"^(?:advertisement|sponsored|anzeige|publicité|publicidad)\b",
    "comments": r"^(?:\d+ |reader )?(?:comments?|responses|replies|kommentare|commentaires"
    r"|comentarios)[\W\d]*$|^leave a (?:reply|comment)|\b(?:says|wrote):",
    "related": r"^(?:related|read (?:more|next|also)|more (?:from|stories)"
    r"|you m(?:ay|ight) also)\b",
}
MAX_CUE_CHARS = 200
# An article candidate needs either this fraction of the page's body text or this many characters.
FAIR_SHARE, STORY_CHARS = 0.2, 400

# Content landmarks, ordered by how strongly the markup identifies the main content.
NO_LANDMARK, NAMED, MAIN, ARTICLE = range(4)
# Transition types between consecutive blocks.
N_TRANSITION_TYPES = 3
SAME_PARENT, NESTED, APART = range(N_TRANSITION_TYPES)

_CUE_REGEX = re.compile(
    "|".join(f"(?P<{name}>{pattern})" for name, pattern in CUE_PATTERNS.items())
)
_HEADINGS = frozenset(f"h{level}" for level in range(1, 7))
_SUBHEADINGS = _HEADINGS - {"h1"}
_LEAF_TAGS = _HEADINGS | {"p", "li", "pre", "dt", "dd", "ul", "ol", "dl", "blockquote"}


class _ElementContext(NamedTuple):
    """Context inherited by all descendants of an element."""

    tags: frozenset[str] = frozenset()
    parts: frozenset[str] = frozenset()
    landmarks: frozenset[int] = frozenset({NO_LANDMARK})


def extract_block_features(
    blocks: Sequence[TextBlock], elements: Sequence[Element]
) -> Iterator[SequenceItem]:
    """Yield the CRF features and transition type for each block of a page."""
    contexts = _build_contexts(blocks, elements)
    landmark, eligible = _find_content_landmark(
        blocks, [contexts[block.element] for block in blocks]
    )
    headline, article = _find_main_article(blocks, elements, eligible)
    cum_chars = [0, *accumulate(len(block.text) for block in blocks)]
    cum_link_chars = [0, *accumulate(block.link_chars for block in blocks)]
    peer_chars = Counter()
    for block in compress(blocks, eligible):
        peer_chars[block.element.parent, block.element.tag] += (
            len(block.text) - block.link_chars
        )
    body_chars = max(peer_chars.total(), 1)
    last_eligible = max(compress(range(len(blocks)), eligible), default=0)

    previous = elements[0]
    section = "none"
    section_stop = 0
    for i, block in enumerate(blocks):
        element = block.element
        text = block.text
        context = contexts[block.element]
        parent = element.parent or element
        cue_match = len(text) <= MAX_CUE_CHARS and _CUE_REGEX.search(text.lower())
        cue = cue_match.lastgroup if cue_match else "none"
        if element.tag in _HEADINGS and (cue_match or i >= section_stop):
            section = cue
            section_stop = parent.stop if cue_match else 0

        zone = (
            "marked"
            if context.parts
            else f"landmark{landmark}" if eligible[i] else "outside"
        )
        if section == "comments" and i < section_stop:
            zone, eligible[i] = "comments", False
        position = (
            "before" if i < article.first else "inside" if i < article.stop else "after"
        )
        link_density = _bucketize_ratio(block.link_chars, len(text))
        parent_link_density = _bucketize_ratio(
            cum_link_chars[parent.stop] - cum_link_chars[parent.first],
            cum_chars[parent.stop] - cum_chars[parent.first],
        )
        transition = _step(previous, element)
        # These features are crossed with the zone because their meaning depends on it. They are
        # also crossed with eligibility, so the eligible zones share one set of weights.
        base_features = (
            "any",
            f"peers={_bucketize_ratio(peer_chars[element.parent, element.tag], body_chars)}",
            f"story={position}",
            f"headline={'none' if headline is None else (i > headline) - (i < headline)}",
            f"title={element.tag == 'h1' and any(eligible[i + 1 : i + 2])}",
            f"heads_nothing={element.tag in _SUBHEADINGS and i >= last_eligible}",
            f"links={link_density}",
            f"links_around={parent_link_density}",
            f"cue={cue}",
            f"cue={bool(cue_match)}/step={transition}/same_tag={element.tag == previous.tag}",
            f"length={min(len(text).bit_length(), 9)}",
        )
        features = [
            *context.tags,
            *context.parts,
            *(
                f"{scope}/{feature}"
                for scope in (zone, eligible[i])
                for feature in base_features
            ),
            f"tag={element.tag}",
            f"section={section if i < section_stop else 'none'}",
            f"sentence={text[-1] in '.!?。'}",
        ]
        yield SequenceItem(features, transition)
        previous = element


def _build_contexts(
    blocks: Sequence[TextBlock], elements: Sequence[Element]
) -> dict[Element, _ElementContext]:
    wrappers = _find_content_wrappers(blocks, elements)
    with_heading = _find_elements_containing(elements, _HEADINGS)
    secondary_articles = _find_secondary_articles(blocks, elements)
    contexts = {elements[0]: _ElementContext()}
    for element in elements[1:]:
        tags, parts, landmarks = contexts[element.parent]
        element_parts = get_parts_for_tag(element.tag) | element.parts
        if element in secondary_articles:
            element_parts.add("side_article")
        if element.tag == "article" or "article" in element.names.split():
            landmarks |= {ARTICLE}
        elif "main" in (element.tag, *element.names.split()):
            landmarks |= {MAIN}
        elif element_parts == {"content"}:
            landmarks |= {NAMED}
        if (any(landmarks) or "content" in element_parts) and element in with_heading:
            # A header inside the content contains the headline, not the site name.
            element_parts.discard("header")
        if element not in wrappers:
            parts |= {f"part={part}" for part in element_parts - {"content"}}
        if element not in wrappers or element.tag in ("article", "main"):
            tags |= {f"in={element.tag}"}
        contexts[element] = _ElementContext(tags, parts, landmarks)
    return contexts


def _find_secondary_articles(
    blocks: Sequence[TextBlock], elements: Sequence[Element]
) -> set[Element]:
    """Return ``article`` elements without a headline, which are likely comments or teasers.

    The result is empty unless another article has both a headline and body text.
    """
    closest_article = {None: None}
    tags_by_article = defaultdict(set)
    for e in elements:
        closest_article[e] = e if e.tag == "article" else closest_article[e.parent]
    for block in blocks:
        tags_by_article[closest_article[block.element]].add(block.element.tag)
    if not any(
        article and {"h1", "p"} <= tags for article, tags in tags_by_article.items()
    ):
        return set()
    articles = {e for e in elements if e.tag == "article" and e.parts != {"content"}}
    return articles - _find_elements_containing(elements, {"h1"})


def _find_elements_containing(
    elements: Sequence[Element], tags: Container[str]
) -> set[Element]:
    """Return the elements matching any of ``tags``, plus their ancestors in ``elements``."""
    matches = set()
    for element in reversed(elements):
        if element.tag in tags or element in matches:
            matches |= {element, element.parent}
    return matches


def _find_content_wrappers(
    blocks: Sequence[TextBlock], elements: Sequence[Element]
) -> set[Element]:
    """The elements that hold the content whatever their names say, such as a form around the page.

    They hold ``main``, an article with a headline, a headline and most of the paragraphs, or the
    content and a sidebar as their columns.
    """
    cum_paragraphs = [0, *accumulate(block.element.tag == "p" for block in blocks)]
    with_headline = _find_elements_containing(elements, {"h1"})
    h1_elements = [element for element in elements if element in with_headline]
    half = max(cum_paragraphs[-1] / 2, 1)
    dominant = {
        e
        for e in h1_elements
        if cum_paragraphs[e.stop] - cum_paragraphs[e.first] > half
    }
    with_content = {e.parent for e in elements if e.parts == {"content"}}
    with_sidebar = {
        e.parent for e in elements if "sidebar" in e.parts or e.tag == "aside"
    }
    multi_column = {e for e in with_content & with_sidebar if "content" in e.parts}
    return (
        dominant
        | multi_column
        | _find_elements_containing(h1_elements, {"article"})
        | _find_elements_containing(elements, {"main"})
    )


def _find_content_landmark(
    blocks: Sequence[TextBlock], contexts: Sequence[_ElementContext]
) -> tuple[int, list[bool]]:
    """Return the strongest landmark that could contain the article, and an eligibility mask.

    A block is eligible if it is inside that landmark and is not marked as boilerplate.
    """
    block_landmarks = [
        () if context.parts else context.landmarks for context in contexts
    ]
    chars, with_headline = Counter(), set()
    for landmarks, block in zip(block_landmarks, blocks):
        for landmark in landmarks:
            chars[landmark] += len(block.text) - block.link_chars
        if block.element.tag == "h1":
            with_headline |= {MAIN, ARTICLE}.intersection(landmarks)
    text_heavy = [
        key for key, n in chars.items() if n > 2 * FAIR_SHARE * chars[NO_LANDMARK]
    ]
    best = max(with_headline or text_heavy, default=NO_LANDMARK)
    return best, [best in landmarks for landmarks in block_landmarks]


def _find_main_article(
    blocks: Sequence[TextBlock], elements: Sequence[Element], eligible: Sequence[bool]
) -> tuple[int | None, Element]:
    """Return the block index of the likely headline and the likely article container.

    The container is the headline's nearest ancestor with enough body text or, if there is no
    headline, the innermost container with most of the body text.
    """
    body_chars = (
        (len(block.text) - block.link_chars)
        * (is_eligible and block.element.tag != "h1")
        for block, is_eligible in zip(blocks, eligible)
    )
    cum_chars = [0, *accumulate(body_chars)]

    def count_chars(start: int, stop: int) -> int:
        return cum_chars[stop] - cum_chars[start]

    headlines = [
        i for i, b in enumerate(blocks) if eligible[i] and b.element.tag == "h1"
    ]
    spans = zip(headlines, [*headlines[1:], len(blocks)])
    headline, _ = max(spans, key=lambda span: count_chars(*span), default=(None, None))
    # Treat a headline with no body text shortly after it as the site name.
    if headline is None or not count_chars(headline, min(headline + 4, len(blocks))):
        containers = (
            e
            for e in elements[::-1]
            if e.tag not in _LEAF_TAGS and e.stop > e.first + 1
        )
        candidates = (
            e for e in containers if count_chars(e.first, e.stop) > 0.55 * cum_chars[-1]
        )
        return None, next(candidates, elements[0])
    article = blocks[headline].element
    min_chars = min(FAIR_SHARE * cum_chars[-1], STORY_CHARS)
    while article.parent and count_chars(headline, article.stop) < min_chars:
        article = article.parent
    return headline, article


def _bucketize_ratio(numerator: int, denominator: int) -> int:
    """Round a ratio down to 0, 3, 6 or 9 tenths."""
    return min(10 * numerator // denominator // 3 * 3, 9)


def _step(previous: Element, element: Element) -> int:
    if previous.parent is element.parent:
        return SAME_PARENT
    ancestry = {previous, previous.parent, previous.parent and previous.parent.parent}
    return NESTED if element.parent in ancestry or element in ancestry else APART
