"""Synthetic labelled pages for bootstrapping: random articles rendered in common web layouts.

A page's label is the main text it was generated with, so labels are independent of the features a
model uses to classify its content. Every feature also appears in misleading contexts, and every
kind of boilerplate also appears with prose that resembles the article's.
"""

import random
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Start tags for block-level boilerplate, inline boilerplate, and inline content elements.
_BOILERPLATE_BLOCK_TAGS = """aside; nav; footer; form; dialog; div hidden; p style="display: none"; div class=ad;
    div class=cookie-notice; p class=sponsored; div id=sidebar; section class=newsletter;
    div role=alert; div class=x7-promo-tile; div class=sticky-advert; section class=comments-panel;
    div id=comments; table class=banner; button; template"""
_BOILERPLATE_INLINE_TAGS = "span class=ad; a href=/ class=advert; span hidden; b style=display:none; i class=my-ad"
_INLINE_CONTENT_TAGS = "b; em; a href=/; a href=/ class=external; span class=term; code; span id=search-trees"
# Start tags for the article container, ranging from semantic markup to generic elements.
_CONTENT_CONTAINER_TAGS = """article; article; article class="post tag-social"; main; div role=main;
    article class="story share-enabled"; div class=entry-content; div id=story; div; div; section"""
_WRAPPER_TAGS = """div; div; main; form; div class="page has-sidebar"; div class=sidebar-right;
    div id=nav-push; div class=menu-closed"""
_SECTION_HEADINGS = "Related work; Binary search; Social history; Cookies; Navigation; Results; Background"
_TRAILING_BOILERPLATE_HEADINGS = (
    "3 Comments; Comments; One response to it; Related posts; Leave a reply"
)


def generate_example_pages(
    spark: SparkSession, count: int = 400, seed: int = 0
) -> DataFrame:
    """Generate rows of page ``html`` and its main ``text``, deterministically for a given seed."""
    html_pages, texts = zip(
        *(_PageGenerator(f"{seed}:{page_index}").drawn() for page_index in range(count))
    )
    return spark.createDataFrame(pa.table({"html": html_pages, "text": texts}))


class _PageGenerator:
    def __init__(self, seed: str):
        self._chance = random.Random(seed)
        self._lines = []

    def drawn(self) -> tuple[str, str]:
        if self._now_and_then(0.1):
            return self._article(), "\n".join(self._lines)
        container_tag = self._one_of(_CONTENT_CONTAINER_TAGS)
        is_semantic = "article" in container_tag or "main" in container_tag
        generate_content = (
            self._display if is_semantic and self._now_and_then(0.15) else self._article
        )
        content = _render_element(container_tag, generate_content())
        if is_semantic:
            content = (
                self._sometimes(0.3, _render_element("div", self._prose())) + content
            )
            content += self._sometimes(
                0.3, _render_element("div", self._prose() + self._prose())
            )
            content += self._sometimes(0.2, self._some(self._teaser, 3))
        body = self._top() + self._some(self._furniture, 2) + content + self._bottom()
        for _ in range(self._chance.randrange(3)):
            wrapper_tag = self._one_of(_WRAPPER_TAGS)
            body = _render_element(
                (
                    wrapper_tag
                    if wrapper_tag != "main" or "article" in container_tag
                    else "div"
                ),
                body,
            )
        return f"<html><title>{self._words(2, 6)}</title><body>{body}", "\n".join(
            self._lines
        )

    def _article(self) -> str:
        header = self._kept(self._one_of("h1; h1; h1; h2; h1 id=social-life"), 2, 9)
        if self._now_and_then(0.3):
            lead = self._kept("p", 3, 25) if self._now_and_then(0.6) else ""
            header = _render_element(
                self._one_of("header; div class=entry-header"), header + lead
            )
        parts = [header, self._paragraph(), self._paragraph()]
        generators = (
            3 * [self._paragraph]
            + 2 * [self._display]
            + [self._section, self._furniture]
        )
        parts += [
            self._chance.choice(generators)() for _ in range(self._chance.randrange(9))
        ]
        return "".join(parts) + self._sometimes(0.3, self._comments())

    def _paragraph(self) -> str:
        prefix, inline_text, suffix = (
            self._words(1, self._chance.choice((3, 25, 25))) for _ in range(3)
        )
        self._lines.append(f"{prefix} {inline_text} {suffix}")
        boilerplate = self._sometimes(
            0.1,
            _render_element(self._one_of(_BOILERPLATE_INLINE_TAGS), self._words(1, 8)),
        )
        return f"<p>{prefix} {_render_element(self._one_of(_INLINE_CONTENT_TAGS), inline_text)} {boilerplate} {suffix}</p>"

    def _section(self) -> str:
        topic = self._one_of(_SECTION_HEADINGS)
        id_attribute = self._sometimes(0.8, f" id={topic.lower().replace(' ', '-')}")
        # A single-word id identifies the section's topic only if the heading matches it.
        heading = (
            topic if " " not in topic or self._now_and_then(0.4) else self._words(0, 4)
        )
        self._lines += [heading] * bool(heading)
        inner_html = (
            _render_element("h2", heading)
            + self._paragraph()
            + self._some(self._paragraph, 2)
        )
        return _render_element(self._one_of("section; div") + id_attribute, inner_html)

    def _display(self) -> str:
        """Generate main content that does not resemble prose, such as a list, table or code block."""
        kind = self._one_of("list; table; code; figure; quote; link; text; heading")
        if kind == "list":
            items = self._kept("li", 4, 9) + self._kept("li", 1, 3, "a href=/")
            items += self._some(lambda: self._kept("li", 1, 9), 3)
            return _render_element(self._one_of("ul; ol"), items)
        if kind == "table":
            header_row = _render_element(
                self._one_of("tr; tr class=header"), self._kept("th", 2, 4)
            )
            cells = self._kept("td", 1, 4) + self._kept(
                "td", 1, 3, self._one_of("b; a href=/")
            )
            return _render_element(
                "table",
                header_row
                + _render_element(self._one_of("tr; tr; tr class=footer"), cells),
            )
        if kind == "code":
            return self._kept(
                "pre", 2, 12, self._one_of("span class=comment; i class=hl-comment")
            )
        if kind == "figure":
            return _render_element(
                "figure", "<img src=a.png>" + self._kept("figcaption", 2, 12)
            )
        if kind == "quote":
            return _render_element("blockquote", self._paragraph())
        if kind == "link":
            return self._kept("p", 1, 8, "a href=/")
        if kind == "heading":
            return self._kept(
                "h3", 1, 6, self._one_of("span; a href=#; a class=header href=#")
            )
        return self._kept(self._one_of("div; span"), 1, 30) + "<hr>"

    def _furniture(self) -> str:
        if self._now_and_then(0.25):
            return self._links()
        block_tag = self._one_of(_BOILERPLATE_BLOCK_TAGS)
        if block_tag.startswith(("p ", "button")):
            return _render_element(block_tag, self._words(1, 30))
        content_options = self._prose(), self._words(1, 30), self._links()
        return _render_element(block_tag, self._chance.choice(content_options))

    def _comments(self) -> str:
        tag = self._one_of("div; article; li; blockquote")
        entries = self._prose() * (tag == "div") + _render_element(tag, self._prose())
        entries += self._some(
            lambda: _render_element(
                tag, f"<h4>{self._words(1, 2)}</h4>{self._prose()}"
            ),
            4,
        )
        if tag == "article" and self._now_and_then(0.5):
            return entries
        comments = (
            _render_element(
                self._one_of("h2; h3"), self._one_of(_TRAILING_BOILERPLATE_HEADINGS)
            )
            + entries
        )
        return (
            _render_element("section", comments)
            if self._now_and_then(0.5)
            else comments
        )

    def _top(self) -> str:
        site_name = _render_element(
            self._one_of("h1; div; p"), _render_element("a href=/", self._words(1, 3))
        )
        tagline = self._sometimes(
            0.4, _render_element(self._one_of("p; div"), self._words(2, 9))
        )
        return _render_element(
            self._one_of("header; div id=header; div"),
            site_name + tagline + self._links(),
        )

    def _bottom(self) -> str:
        comments = self._sometimes(0.2, _render_element("div", self._comments()))
        footer = _render_element(
            self._one_of("footer; div id=footer; div; p"), self._words(2, 14)
        )
        return comments + self._some(self._furniture, 2) + footer

    def _links(self) -> str:
        links = [
            _render_element("a href=/", self._words(1, 6))
            for _ in range(self._chance.randint(2, 5))
        ]
        if self._now_and_then(0.3):
            return _render_element("div", " | ".join(links))
        link_list = _render_element("ul", "".join(f"<li>{link}" for link in links))
        return (
            f"<div><h3>{self._words(1, 1)}</h3>{link_list}</div>"
            if len(links) > 4
            else link_list
        )

    def _teaser(self) -> str:
        title = _render_element("h3", _render_element("a href=/", self._words(2, 5)))
        return _render_element("article", f"{title}<p>{self._words(3, 9)}")

    def _prose(self) -> str:
        paragraphs = (
            f"<p>{self._words(5, 40)}</p>" for _ in range(self._chance.randint(1, 2))
        )
        return self._sometimes(0.2, f"<h4>{self._words(1, 4)}</h4>") + "".join(
            paragraphs
        )

    def _kept(
        self, start_tag: str, min_words: int, max_words: int, inline_tag: str = "span"
    ) -> str:
        self._lines.append(self._words(min_words, max_words))
        return _render_element(start_tag, _render_element(inline_tag, self._lines[-1]))

    def _words(self, min_words: int, max_words: int) -> str:
        word_lengths = self._chance.choices(
            range(3, 9), k=self._chance.randint(min_words, max_words)
        )
        return " ".join(
            "".join(self._chance.choices(ascii_lowercase, k=length))
            for length in word_lengths
        )

    def _some(self, generate, max_count: int) -> str:
        return "".join(generate() for _ in range(self._chance.randint(0, max_count)))

    def _sometimes(self, probability: float, markup: str) -> str:
        return markup * self._now_and_then(probability)

    def _now_and_then(self, probability: float) -> bool:
        return self._chance.random() < probability

    def _one_of(self, choices: str) -> str:
        return self._chance.choice(choices.split(";")).strip()


def _render_element(start_tag: str, inner_html: str) -> str:
    return f"<{start_tag} >{inner_html}</{start_tag.split()[0]}>"
