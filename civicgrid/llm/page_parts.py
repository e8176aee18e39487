"""Classify HTML elements into page parts by their tags, roles and class names."""

import re

from civicgrid.session import register_module_by_value

register_module_by_value(__name__)

# Tags, roles and class name keywords, grouped by the page part they usually indicate.
PART_WORDS = {
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toc toolbar"
    " topnav subnav tabs skip",
    "header": "header",
    "masthead": "masthead banner topbar logo branding",
    "footer": "footer foot contentinfo copyright legal colophon",
    "sidebar": "aside sidebar side rail widget widgets complementary related recommended popular"
    " trending",
    "notice": "cookie cookies consent gdpr notice alert dialog alertdialog modal popup overlay"
    " disclaimer paywall",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo",
    "form": "form search login signup subscribe subscription newsletter",
    "comments": "comment comments commentlist reply replies respond responses discussion disqus",
    "social": "share sharing social tags byline meta",
    "content": "article main content post entry story prose",
}
# Affixes often joined to the keywords without a separator, as in "leftsidebar" and "adbox".
PREFIXES = "main page site global top bottom left right user reader"
SUFFIXES = "area banner bar block box container list section slot unit wrap wrapper"

_WORD_TO_PART = {
    word: part for part, words in PART_WORDS.items() for word in words.split()
}
_PART_WORD_REGEX = re.compile(
    "(?:{})?({})(?:{})?".format(
        *map("|".join, (PREFIXES.split(), _WORD_TO_PART, SUFFIXES.split()))
    )
)
_NAME_WORD_REGEX = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names like these describe a state or a topic rather than a page part.
_QUALIFIER_REGEX = re.compile(r"\b(?:has|with|without|no|is|tag|category)[-_]\S+")


def get_parts_for_names(names: str) -> frozenset[str]:
    """Return the ``PART_WORDS`` keys matched by any word in ``names``."""
    words = _NAME_WORD_REGEX.findall(_QUALIFIER_REGEX.sub("", names)) if names else ()
    matches = (_PART_WORD_REGEX.fullmatch(word.lower()) for word in words)
    return frozenset(_WORD_TO_PART[match[1]] for match in matches if match)


def get_parts_for_tag(tag: str) -> set[str]:
    """Return a set with the page part for a standard HTML tag, or an empty set if it has none."""
    return {_WORD_TO_PART[tag]} if tag in _WORD_TO_PART else set()
