"""Parse possibly malformed HTML into trees of block elements, with text blocks as leaves."""

import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np

from fleetlens.llm.cues import (
    ANCHOR,
    APPENDIX,
    APPENDIX_HEADING,
    HEADING,
    INLINE,
    TEXT,
    extract_cues,
    tokenize_name,
)

# Elements that neither start nor end a block of text.
_INLINE_TAGS = set(
    """a abbr acronym area b base bdi bdo big body br cite code col data del dfn em embed font head
    html i img input ins kbd label link mark math meta mi mn mo nobr param picture q rp rt ruby s
    samp small source span strike strong sub sup time track tt u var wbr""".split()
)
# The subset that are void elements, or whose attributes describe the whole page.
_CUELESS_TAGS = set(
    "area base body br col embed head html img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>, which any block closes.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(["dd", "dt"], ("dd", "dt")),
    **dict.fromkeys(["td", "th"], ("td", "th")),
    "li": ("li",),
    "tr": ("td", "th", "tr"),
}

# Matches comments, elements whose content is not page text, tags, and declarations.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_REPEATED_SPACES_PATTERN = re.compile("  +")
_OVERLONG_REFERENCE_PATTERN = re.compile(r"&#(?=[0-9]{12})0*+([0-9]{0,8})[0-9]*+")

# Index of the cue bitmask in a node record.
_CUES_INDEX = 2


class Forest(NamedTuple):
    """The nodes of multiple pages, in document order. Each page's root is its own parent.

    A text block is one leaf, or several if parts of it have cues; ``blocks`` holds the index of
    the block's first leaf.
    """

    parents: np.ndarray
    cues: np.ndarray
    chars: np.ndarray
    link_chars: np.ndarray
    blocks: np.ndarray
    texts: list[str]
    levels: list[np.ndarray]

    def has(self, cue: int) -> np.ndarray:
        return self.cues & cue > 0

    def below(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each node's subtree."""
        sums = values.astype(np.float64)
        for level in self.levels[:0:-1]:
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def within(self, flags: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that are flagged or have a flagged ancestor."""
        flags = flags.copy()
        for level in self.levels[1:]:
            flags[level] |= flags[self.parents[level]]
        return flags

    def pages(self) -> np.ndarray:
        return (
            np.searchsorted(self.levels[0], np.arange(len(self.parents)), "right") - 1
        )

    def on_page(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each node's page."""
        pages = self.pages()
        return np.bincount(pages, values)[pages]

    def line(self, leaves: Iterable[int]) -> str:
        """Concatenate the text of the given leaves of one block."""
        return _REPEATED_SPACES_PATTERN.sub(
            " ", "".join(self.texts[leaf] for leaf in leaves)
        ).strip()

    def joined(self, mask: np.ndarray) -> list[str]:
        """Return each page's text selected by ``mask``, one block per line."""
        lines = [[] for _ in self.levels[0]]
        leaves = np.flatnonzero(mask & self.has(TEXT))
        pages = self.pages().tolist()
        blocks = self.blocks.tolist()
        for first_leaf, block_leaves in groupby(leaves.tolist(), blocks.__getitem__):
            lines[pages[first_leaf]].append(self.line(block_leaves))
        return ["\n".join(filter(None, page_lines)) for page_lines in lines]


def parse_pages(pages: Iterable[str | None]) -> Forest:
    nodes, texts = [], []
    for page in pages:
        _PageParser(nodes, texts).read(page or "")
    parents, depths, *rest = np.array(nodes, np.int64).reshape(-1, 6).T
    levels = np.split(
        np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
    )
    return Forest(parents, *rest, texts, levels)


@dataclass(slots=True)
class _OpenBlock:
    """An open block element. ``appendix`` is the heading tag that started an appendix in it."""

    tag: str
    node: int
    id_words: tuple[str, ...] = ()
    appendix: str = ""


class _OpenInline(NamedTuple):
    """An open inline element with cues, plus its same-tag nesting level and block depth."""

    tag: str
    nesting: int
    depth: int
    cues: int


class _PageParser:
    """Parses a page, appending ``[parent, depth, cues, chars, link_chars, block]`` per node."""

    def __init__(self, nodes: list[list[int]], texts: list[str]):
        self.nodes, self.texts = nodes, texts
        self.path = []
        self.marks = []
        self.open_tags = Counter()
        self.pieces = []
        self.in_link = False
        self.link_chars = 0
        self.block = None
        self.path.append(_OpenBlock("", self._add(0)))

    def read(self, page: str) -> None:
        page = _OVERLONG_REFERENCE_PATTERN.sub(r"&#0\1", page.removeprefix("\ufeff"))
        # Append a sentinel <hr> to flush the last block.
        tokens = iter([*_MARKUP_PATTERN.split(page), None, "", "hr", ""])
        for data, _, is_end, tag, attributes in zip(*[tokens] * 5):
            if data:
                self.pieces.append(html.unescape(data))
                self.link_chars += self.in_link * len(self.pieces[-1])
            if tag is None:
                continue
            if (tag := tag.lower()) in _INLINE_TAGS:
                self._inline(tag, attributes, bool(is_end))
                continue
            self._flush(ends_block=True)
            if not is_end:
                self._open(tag, attributes)
            while is_end and self.open_tags[tag] and self._close() != tag:
                pass

    def _inline(self, tag: str, attributes: str, is_end: bool) -> None:
        if tag == "br":
            self.pieces.append(" ")
        elif tag == "a":
            self.in_link = not is_end and "href" in attributes.lower()
        if tag in _CUELESS_TAGS:
            return
        if is_end and self.marks and self.marks[-1][:2] == (tag, self.open_tags[tag]):
            self._flush()
            self.marks.pop()
        self.open_tags[tag] += -1 if is_end else 1
        if not is_end and (cues := extract_cues(tag, attributes)[0]):
            self._flush()
            cues |= self._marked()
            self.marks.append(
                _OpenInline(tag, self.open_tags[tag], len(self.path), cues)
            )

    def _open(self, tag: str, attributes: str) -> None:
        while self.path[-1].tag == "p" or self.path[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close()
        if tag != "hr" and not attributes.endswith("/"):
            cues, id_words = extract_cues(tag, attributes)
            if cues & HEADING and tag <= self.path[-1].appendix:
                self.path[-1].appendix = ""
            self.path.append(_OpenBlock(tag, self._add(cues), id_words))
            self.open_tags[tag] += 1

    def _close(self) -> str:
        tag = self.path.pop().tag
        self.open_tags[tag] -= 1
        while self.marks and self.marks[-1].depth > len(self.path):
            self.marks.pop()
        return tag

    def _flush(self, ends_block: bool = False) -> None:
        """Emit the buffered text as a leaf. Within a block, leading and trailing space is kept."""
        if self.pieces:
            raw_text = "".join(self.pieces)
            text = " ".join(raw_text.split())
            if text and self.nodes[self.path[-1].node][_CUES_INDEX] & HEADING:
                self._note_heading(text)
            if text or self.block is not None:
                self.block = len(self.nodes) if self.block is None else self.block
                padded_text = (
                    " " * raw_text[:1].isspace() + text + " " * raw_text[-1:].isspace()
                )
                self._add(
                    TEXT | INLINE * bool(self.marks) | self._marked(),
                    padded_text,
                    len(text),
                )
            self.pieces, self.link_chars = [], 0
        if ends_block:
            self.block = None

    def _note_heading(self, text: str) -> None:
        parent, heading = self.path[-2:]
        if heading.tag != "h1" and APPENDIX_HEADING.fullmatch(text):
            parent.appendix = heading.tag
            self.nodes[heading.node][_CUES_INDEX] |= APPENDIX
            return
        for element in (parent, heading):
            if element.id_words and element.id_words == tokenize_name(text):
                self.nodes[element.node][_CUES_INDEX] |= ANCHOR

    def _marked(self) -> int:
        return self.marks[-1].cues if self.marks else 0

    def _add(self, cues: int, text: str = "", chars: int = 0) -> int:
        node = parent = len(self.nodes)
        if self.path:
            parent = self.path[-1].node
            cues = cues | APPENDIX * bool(self.path[-1].appendix)
        link_chars = min(self.link_chars, chars)
        self.nodes.append(
            [parent, len(self.path), cues, chars, link_chars, self.block or 0]
        )
        self.texts.append(text)
        return node
