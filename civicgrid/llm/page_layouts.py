"""Synthetic labelled pages for training the extractor when the user provides no training data.

Each page surrounds an article with typical site boilerplate, marked up with semantic tags,
descriptive class names or opaque ones. The label is the article's text. Words are random letters,
so that the model learns layout rather than language.
"""

import string
from collections.abc import Iterator
from random import Random

# Maps each page part to its semantic tag, followed by its common class names.
MARKUP = {
    "menu": ("nav", "menu", "navbar", "main-nav", "breadcrumbs", "pagination"),
    "header": ("header", "header", "site-header", "masthead", "topbar"),
    "footer": ("footer", "footer", "site-footer", "legal", "copyright"),
    "sidebar": ("aside", "sidebar", "widget-area", "related-posts", "right-rail"),
    "notice": ("dialog", "cookie-banner", "consent", "notice", "modal"),
    "advert": ("aside", "ad", "banner", "advertisement", "sponsored", "promo"),
    "form": ("form", "newsletter", "subscribe-box", "search"),
    "comments": ("", "comments", "comment-list", "discussion", "responses"),
    "social": ("footer", "share", "social-links", "tags", "post-meta"),
    "content": (
        "article",
        "content",
        "post",
        "entry-content",
        "article-body",
        "story",
        "main",
    ),
}
STOCK_PHRASES = {
    "footer": ("© 2024", "Copyright 2019", "All rights reserved.", "Privacy policy"),
    "notice": (
        "We use cookies.",
        "This site uses cookies.",
        "Please enable JavaScript.",
    ),
    "advert": ("Advertisement", "Sponsored"),
    "form": ("Subscribe to our newsletter.", "Sign up", "Log in"),
    "comments": ("Comments", "3 comments", "12 responses", "Leave a reply"),
    "sidebar": ("Related", "Read more", "You may also like", "More stories"),
    "social": ("Share this", "Follow us"),
}


def generate_labelled_pages(
    count: int = 600, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Generate (HTML, main text) pairs, deterministically for a given ``seed``."""
    rng = Random(seed)
    letters = string.ascii_lowercase
    words = ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(5000)]
    return (_PageGenerator(rng, words).render() for _ in range(count))


class _PageGenerator:
    def __init__(self, rng: Random, words: list[str]) -> None:
        self._random, self._vocabulary = rng, words
        self._style = rng.choice(("semantic", "semantic", "named", "named", "opaque"))
        self._main_text: list[str] = []

    def render(self) -> tuple[str, str]:
        if self._chance(0.15):
            return self._scrap(), "\n".join(self._main_text)
        top = self._some(notice=0.3, header=0.7, menu=0.8, advert=0.4)
        main_column = self._article()
        if (
            main_column.startswith("<article>")
            and "<h1>" in main_column
            and "<p>" in main_column
        ):
            main_column = self._with_side_articles(main_column)
        main_column += self._some(social=0.2, advert=0.2, comments=0.45, form=0.2)
        if self._style == "semantic" and self._chance(0.5):
            main_column = f"<main>{main_column}</main>"
        columns = self._random.sample([main_column, self._some(sidebar=0.6)], 2)
        if self._style != "semantic" and self._chance(0.2):
            last_row = f"<tr><td>{self._sentence(3, 20)}</td></tr>" * self._chance(0.5)
            middle = "<table><tr><td>{}</td><td>{}</td></tr>{}</table>".format(
                *columns, last_row
            )
        else:
            middle = self._maybe_boxed("".join(columns))
        before, after = (
            f"<div>{self._sentence(3, 25)}</div>" * self._chance(p) for p in (0.2, 0.4)
        )
        body = (
            top
            + before
            + middle
            + after
            + self._some(menu=0.2, footer=0.85, notice=0.15)
        )
        return f"<html><body>{self._maybe_boxed(body)}</body></html>", "\n".join(
            self._main_text
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._random.randint(min_words, max_words)
        return " ".join(self._random.choices(self._vocabulary, k=count)).capitalize()

    def _sentence(self, min_words: int, max_words: int) -> str:
        return self._words(min_words, max_words) + "." * self._chance(0.8)

    def _maybe_boxed(self, html: str) -> str:
        return f"<div>{html}</div>" if self._chance(0.3) else html

    def _marked(self, part: str, html: str, has_text_cue: bool = False) -> str:
        """Wrap a part in the page's markup style; ``has_text_cue`` also allows an opaque class."""
        tag, *class_names = MARKUP[part]
        if self._style == "opaque" or has_text_cue and self._chance(0.5):
            return f'<div class="x{self._random.randrange(99)}">{html}</div>'
        if (
            self._style == "semantic"
            and tag
            and self._chance(0.3 if part == "advert" else 0.85)
        ):
            return f"<{tag}>{html}</{tag}>"
        tag = self._random.choice(("div", "div", "section"))
        return f'<{tag} class="{self._random.choice(class_names)}">{html}</{tag}>'

    def _kept(self, tag: str, text: str, with_link: bool = False) -> str:
        self._main_text.append(text)
        first_word, space, rest = text.partition(" ")
        inner_html = f'<a href="#">{first_word}</a>{space}{rest}' if with_link else text
        return f"<{tag}>{inner_html}</{tag}>"

    def _scrap(self) -> str:
        """Render a minimal page whose article is one or a few similar blocks with no headline."""
        tag = self._random.choice(
            ("p", "div", "div", "span", "body", "td", "article", "main")
        )
        count = self._random.choice((1, 2, 5)) if tag in ("p", "div") else 1
        max_words = self._random.choice((3, 20, 200))
        blocks = "".join(
            self._kept(tag, self._sentence(1, max_words)) for _ in range(count)
        )
        if tag in ("span", "div") and self._chance(0.5):
            blocks = self._marked("content", blocks)
        return (
            self._some(menu=0.5)
            + blocks
            + self._some(footer=0.5 * (self._style != "opaque"))
        )

    def _article(self) -> str:
        title = ""
        if self._chance(0.9):
            title = self._kept(
                "h1" if self._chance(0.9) else "h2", self._sentence(1, 12)
            )
            if self._style == "semantic" and self._chance(0.25):
                title = f"<header>{title}{self._some(social=0.5)}</header>"
        paragraph_tag = "div" if self._chance(0.1) else "p"
        n_extra_passages = self._random.choice(
            (3, 6, 12) if self._style == "opaque" else (0, 1, 2, 6, 14)
        )
        passages = [
            self._kept(paragraph_tag, self._sentence(1, 60 if n_extra_passages else 6))
        ]
        passages += [self._passage(paragraph_tag) for _ in range(n_extra_passages)]
        boilerplate = (
            ""
            if self._style == "opaque"
            else self._some(social=0.2, comments=0.25, menu=0.2)
        )
        body = self._maybe_boxed("".join(passages)) + boilerplate
        if title.startswith("<h1>") and self._style == "named" and self._chance(0.25):
            return f"<div>{title}{self._marked('content', body)}</div>"
        omit_wrapper = self._style == "opaque" and self._chance(0.15)
        return title + body if omit_wrapper else self._marked("content", title + body)

    def _with_side_articles(self, article: str) -> str:
        """Randomly add comments or teasers without class names, inside or after the article."""
        if self._chance(0.6):
            return article
        nested = self._chance(0.4)
        tag = "article" if nested or self._chance(0.5) else "div"
        title = f'<h3><a href="#">{self._words(2, 8)}</a></h3>' * self._chance(0.4)
        texts = [self._sentence(3, 80) for _ in range(self._random.randint(1, 5))]
        items = "".join(f"<{tag}>{title}<p>{text}</p></{tag}>" for text in texts)
        section = f"<section>{f'<h2>{self._words(1, 4)}</h2>' * self._chance(0.6)}{items}</section>"
        if nested:
            return f"{article.removesuffix('</article>')}{section}</article>"
        return article + section

    def _passage(self, paragraph_tag: str) -> str:
        def render_items(tag: str, max_words: int) -> str:
            texts = [
                self._sentence(1, max_words) for _ in range(self._random.randint(2, 4))
            ]
            return "".join(self._kept(tag, text) for text in texts)

        match self._random.randrange(20):
            case 0 | 1:
                heading = self._kept(
                    self._random.choice(("h2", "h3", "h4")), self._words(1, 7)
                )
                html = heading + self._kept(paragraph_tag, self._sentence(10, 90))
                return f"<section>{html}</section>" if self._chance(0.4) else html
            case 2:
                return "<{0}>{1}</{0}>".format(
                    self._random.choice(("ul", "ol")), render_items("li", 14)
                )
            case 3:
                return (
                    f"<blockquote>{self._kept('p', self._sentence(5, 40))}</blockquote>"
                )
            case 4:
                tag = self._random.choice(("pre", "blockquote", "dd", "figcaption"))
                return self._kept(tag, self._sentence(3, 30))
            case 5:
                return f"<table><tr>{render_items('th', 2)}</tr><tr>{render_items('td', 5)}</tr></table>"
            case 6 | 7 if self._style != "opaque":
                return self._part(
                    self._random.choice(sorted(MARKUP.keys() - {"content", "header"}))
                )
            case 8 | 9 | 10:
                return self._kept(
                    paragraph_tag, self._sentence(1, 8), self._chance(0.1)
                )
            case 11 if self._chance(0.6):
                phrases = self._random.choice(list(STOCK_PHRASES.values()))
                return self._kept(
                    paragraph_tag,
                    f"{self._random.choice(phrases)} {self._sentence(1, 9)}",
                )
            case _:
                return self._kept(
                    paragraph_tag, self._sentence(10, 110), self._chance(0.3)
                )

    def _some(self, **probabilities: float) -> str:
        return "".join(
            self._part(part) for part, p in probabilities.items() if self._chance(p)
        )

    def _links(self, max_words: int) -> str:
        count = self._random.randint(1, 6)
        links = [f'<a href="#">{self._words(1, max_words)}</a>' for _ in range(count)]
        if self._chance(0.3):
            return f"<div>{' | '.join(links)}</div>"
        return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"

    def _part(self, part: str) -> str:
        use_stock_phrase = part in STOCK_PHRASES and self._chance(
            0.9 if self._style == "opaque" else 0.4
        )
        phrase = (
            self._random.choice(STOCK_PHRASES[part])
            if use_stock_phrase
            else self._words(2, 3)
        )
        prose = self._random.choice(("<p>{} {}</p>", "{} {}")).format(
            phrase, self._sentence(2, 45)
        )
        match part:
            case "menu":
                html = self._links(self._random.choice((2, 2, 8)))
            case "header":
                tag = self._random.choice(("h1", "div", "div"))
                html = f"<{tag}>{self._words(2, 3)}</{tag}>"
                html += f"<p>{self._sentence(3, 10)}</p>" * self._chance(
                    0.5
                ) + self._some(menu=0.4)
            case "sidebar":
                html = f"<h3>{phrase}</h3>" + prose * self._chance(0.5)
                html += self._links(9) * self._chance(0.8)
            case "comments":
                count = self._random.randint(1, 5)
                heading = f"<h2>{phrase}</h2>" * (use_stock_phrase or self._chance(0.5))
                html = heading + "".join(self._comment() for _ in range(count))
            case _:
                html = prose + self._links(3) * self._chance(0.3)
        return self._marked(
            part, html, part == "menu" or part == "comments" and use_stock_phrase
        )

    def _comment(self) -> str:
        author = (
            f"<div>{self._words(2, 2)}{' says:' * self._chance(0.4)}</div>"
            * self._chance(0.7)
        )
        tag = "article" if self._style == "semantic" and self._chance(0.4) else "div"
        return f"<{tag}>{author}<p>{self._sentence(3, 80)}</p></{tag}>"
