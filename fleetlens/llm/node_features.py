"""Per-node features for the extraction model: markup cues, text statistics and page position."""

import numpy as np

from fleetlens.llm import cues
from fleetlens.llm.dom import Forest

_NAME_CUES = {
    "name": cues.FURNITURE_NAME,
    "class": cues.CLASS_MENTION,
    "id": cues.ID_MENTION,
}
_BOILERPLATE_CUES = _NAME_CUES | {
    "header": cues.HEADER,
    "beside": cues.BESIDE,
    "form": cues.FORM,
    "control": cues.CONTROL,
    "hidden": cues.HIDDEN,
    "appendix": cues.APPENDIX,
}
_NODE_KINDS = {
    "text": cues.TEXT,
    "inline": cues.INLINE,
    "paragraph": cues.PARAGRAPH,
    "heading": cues.HEADING,
    "list": cues.LIST,
    "item": cues.ITEM,
    "table": cues.TABLE,
}


def compute_node_features(forest: Forest) -> dict[str, np.ndarray]:
    """Return features in [0, 1] for every node. Some flag cues that are likely false positives."""
    has = forest.has
    subtree_sum = forest.below
    parents = forest.parents
    chars = subtree_sum(forest.chars)
    has_title = subtree_sum(has(cues.TITLE)) > 0
    link_density = subtree_sum(forest.link_chars) / np.maximum(chars, 1)
    text_share = chars / np.maximum(forest.on_page(forest.chars), 1)
    n_paragraphs = subtree_sum(has(cues.PARAGRAPH))
    is_main_article = has(cues.ARTICLE) & (
        has_title | has(cues.CONTENT_NAME) | (text_share > 0.5)
    )
    is_landmark = has(cues.MAIN) | is_main_article
    covers_page = (text_share == 1) | has_title & (text_share > 0.5)
    contains_article = (subtree_sum(is_landmark) > 0) | covers_page & (n_paragraphs > 1)
    in_content_tag = forest.within(has(cues.ARTICLE | cues.MAIN))[parents]
    # In code and inside tables, names such as "comment" or "footer" label content, not boilerplate.
    in_code_or_table = (
        forest.within(has(cues.CODE)) | has(cues.TABLE) & has(cues.TABLE)[parents]
    )
    is_exempt = (
        contains_article | has(cues.ANCHOR) | in_code_or_table & ~has(cues.HIDDEN)
    )

    boilerplate_flags = {
        name: has(cue) & ~is_exempt for name, cue in _BOILERPLATE_CUES.items()
    }
    boilerplate_flags["header"] &= ~in_content_tag & ~(
        has(cues.CONTENT_NAME) | (link_density == 0)
    )
    is_flagged = np.any(
        [flags for name, flags in boilerplate_flags.items() if name != "id"], axis=0
    )
    outside_boilerplate = ~forest.within(is_flagged)
    prose_chars = (forest.chars - forest.link_chars) * outside_boilerplate
    in_landmark = forest.within(
        _find_article_landmarks(forest, prose_chars, outside_boilerplate, has_title)
    )
    has_landmark = forest.on_page(in_landmark) > 0
    in_core = forest.within(_find_main_content_nodes(forest, prose_chars))

    is_container = (
        ~has(sum(_NODE_KINDS.values()) | cues.ARTICLE | cues.MAIN) & ~contains_article
    )
    link_score = np.clip(4 * link_density - 2.2, 0, 1)
    return {
        "any": np.ones(len(chars)),
        **{name: has(cue) for name, cue in _NODE_KINDS.items()},
        **boilerplate_flags,
        "excused": has(sum(_BOILERPLATE_CUES.values())) & is_exempt,
        "holds_article": contains_article,
        "content_name": has(cues.CONTENT_NAME),
        "in_landmark": in_landmark,
        "beside_landmark": has_landmark & ~in_landmark,
        "in_core": in_core & ~has_landmark,
        "nested_article": has(cues.ARTICLE) & in_landmark[parents] & ~has_title,
        "link_share": link_density,
        "list_of_links": has(cues.LIST) * link_score,
        "box_of_links": (is_container & (n_paragraphs == 0)) * link_score,
        "has_paragraph": n_paragraphs > 0,
        "length": np.minimum(np.log1p(chars) / 8, 1),
    }


def _find_article_landmarks(
    forest: Forest,
    prose_chars: np.ndarray,
    outside_boilerplate: np.ndarray,
    has_title: np.ndarray,
) -> np.ndarray:
    """Flag the elements marked up as the article, treating short untitled ones as teasers."""
    articles = forest.has(cues.ARTICLE) & outside_boilerplate
    page_prose_chars = forest.on_page(prose_chars)
    masks_by_priority = (
        articles & has_title,
        articles & (4 * forest.below(prose_chars) >= page_prose_chars),
        forest.has(cues.MAIN) & outside_boilerplate,
        articles
        & (
            4 * forest.on_page(prose_chars * forest.within(articles))
            >= page_prose_chars
        ),
    )
    landmarks = np.zeros_like(articles)
    for mask in masks_by_priority:
        landmarks |= mask & (forest.on_page(landmarks) == 0)
    return landmarks


def _find_main_content_nodes(forest: Forest, prose_chars: np.ndarray) -> np.ndarray:
    """Flag each page's element with the most paragraph text, plus its parent if that has the title."""
    has = forest.has
    parents = forest.parents
    subtree_chars = forest.below(prose_chars)
    is_text_block = has(cues.PARAGRAPH | cues.HEADING)
    is_title = (
        (subtree_chars > 0)
        & has(cues.TITLE | cues.HEADER)
        & (forest.below(has(cues.TITLE)) > 0)
    )
    contributions = (
        subtree_chars * (is_text_block + has(cues.TEXT) / 3) + 100 * is_title
    )
    scores = np.bincount(parents, contributions, len(parents)) * ~is_text_block
    page_max_scores = np.zeros(len(forest.levels[0]))
    np.maximum.at(page_max_scores, forest.pages(), scores)
    is_main = (scores == page_max_scores[forest.pages()]) & (scores > 0)
    has_title_child = np.bincount(parents, is_title, len(parents)) > 0
    is_main[parents[is_main & ~has_title_child & has_title_child[parents]]] = True
    return is_main
