"""Markup features (cues) of DOM nodes. None is a hard rule: a model learns the weight of each."""

import re

# Node type bit flags. An inline node is a fragment of a text block that has its own cues.
TEXT, INLINE, PARAGRAPH, CODE, HEADING, TITLE, LIST, ITEM, TABLE = (
    1 << n for n in range(9)
)
ARTICLE, MAIN, HEADER, BESIDE, FORM, CONTROL, HIDDEN = (1 << n for n in range(9, 16))
# A class or id with a boilerplate word is a FURNITURE_NAME if all its words are layout words, and
# a CLASS_MENTION or ID_MENTION otherwise.
CONTENT_NAME, FURNITURE_NAME, CLASS_MENTION, ID_MENTION = (
    1 << n for n in range(16, 20)
)
# An anchor's id matches its heading text. An appendix follows a heading such as "3 Comments".
ANCHOR, APPENDIX = 1 << 20, 1 << 21

_TAGS_BY_CUE = {
    PARAGRAPH: "p blockquote",
    PARAGRAPH | CODE: "pre",
    HEADING | TITLE: "h1",
    HEADING: "h2 h3 h4 h5 h6",
    LIST: "ul ol dl",
    ITEM: "li dt dd figure figcaption",
    TABLE: "table caption thead tbody tfoot tr th td",
    ARTICLE: "article",
    MAIN: "main",
    HEADER: "header",
    BESIDE: "aside footer menu nav",
    FORM: "form",
    CONTROL: "audio button canvas dialog object select svg template video",
}
_TAG_CUES = {tag: cues for cues, tags in _TAGS_BY_CUE.items() for tag in tags.split()}

# Words commonly used in a class, id or role to denote main content, page headers, boilerplate and
# generic layout elements.
_CONTENT_WORDS = set("article body content entry main post story text".split())
_HEADER_WORDS = {"header", "masthead"}
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog footer menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies search share sidebar social
    sponsor sponsored subscribe toolbar widget""".split()
)
_LAYOUT_WORDS = _CONTENT_WORDS.union(
    _HEADER_WORDS,
    _BOILERPLATE_WORDS,
    """area articles bar block bottom box buttons container form icons inline inner item left link
    links list page panel posts primary right section signup site slot top unit wrap
    wrapper""".split(),
)
# Class prefixes that denote a topic or a state, as in "tag-social" or "has-sidebar".
_QUALIFIERS = set("category has is no tag topic with".split())

APPENDIX_HEADING = re.compile(
    r"""(?:(?:\d+|no|one)\s(?:comments?|responses?|repl(?:y|ies)|thoughts?)(?:\s(?:on|to)\s.*)?
    | (?:readers?'?\s|user\s|all\s)?comments(?:\s\(?\d+\)?)?
    | (?:leave|post|add)\sa\s(?:reply|comment)
    | related\s(?:articles|posts|stories) | you\s(?:may|might)\salso\slike | share\sthis):?""",
    re.IGNORECASE | re.VERBOSE,
)

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_CUE_ATTRIBUTE_PATTERN = re.compile("class|id|role|style|itemprop", re.IGNORECASE)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def tokenize_name(name: str) -> tuple[str, ...]:
    return tuple(word.lower() for word in _NAME_WORD_PATTERN.findall(name))


def extract_cues(tag: str, attributes: str) -> tuple[int, tuple[str, ...]]:
    """Return the cue bitmask of a start tag and the words in its id."""
    cues = _TAG_CUES.get(tag, 0)
    if not (attributes and _CUE_ATTRIBUTE_PATTERN.search(attributes)):
        return cues, ()
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = f"{attrs.get('class', '')} {attrs.get('role', '')}".split()
    id_words = tokenize_name(attrs.get("id", ""))
    names = [(tokenize_name(name), CLASS_MENTION) for name in classes] + [
        (id_words, ID_MENTION)
    ]
    for words, mention_cue in names:
        if words and words[0] not in _QUALIFIERS:
            cues |= CONTENT_NAME * _CONTENT_WORDS.issuperset(words)
            cues |= HEADER * (words[-1] in _HEADER_WORDS)
            if _BOILERPLATE_WORDS.intersection(words):
                cues |= (
                    FURNITURE_NAME if _LAYOUT_WORDS.issuperset(words) else mention_cue
                )
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_main = attrs.get("role") == "main" or attrs.get("itemprop") == "articleBody"
    return cues | MAIN * is_main | HIDDEN * is_hidden, id_words
