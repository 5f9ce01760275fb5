"""Parse HTML into an outline of containers and text blocks, in linear time and tolerating malformed markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

# Tags grouped by their effect on text flow. All other tags are inline.
CONTAINER_TAGS = set(
    "article aside center details dialog div fieldset figure footer form header main menu nav".split()
)
CONTAINER_TAGS |= set("section table td ul ol dl".split())
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "address blockquote caption dd dt figcaption hgroup legend li p pre summary th tr".split()
)
LINE_BREAK_TAGS = CONTAINER_TAGS | PARAGRAPH_TAGS | {"body", "br", "hr"}
NON_NESTING_TAGS = set(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Boilerplate is identified by tag, or by a word in the element's class, id or role.
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header menu nav select svg template video".split()
)
BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr header
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply respond
    share sharing sidebar signup social sponsor sponsored subscribe widget""".split()
)
ARTICLE_WORDS = {"article", "articlebody", "entry", "post", "story"}
CONTENT_WORDS = ARTICLE_WORDS | {"content", "main"}
DISCUSSION_WORDS = {"comment", "commentlist", "comments", "disqus", "replies", "reply"}
# Boilerplate that often repeats the page title.
TITLE_CONTAINER_WORDS = DISCUSSION_WORDS | {
    "banner",
    "footer",
    "header",
    "masthead",
    "modal",
    "popup",
}
STRONG_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert adverts breadcrumb breadcrumbs disqus navbar promo".split()
)
# Words in a class or id that describe an element's position or layout rather than its purpose.
WRAPPER_WORDS = set("container content layout main page site wrap wrapper".split())
LAYOUT_WORDS = (WRAPPER_WORDS | ARTICLE_WORDS).union(
    """area articles bar block body bottom box button buttons form holder icons inline inner item items left link links
    list panel posts primary reader right secondary section slot stories text thread top unit user""".split()
)
# Tags whose class names are only for styling: code and its descendants, and table parts within the content.
CODE_TAGS = {"code", "kbd", "pre", "samp"}
TABLE_PART_TAGS = set("caption tbody td tfoot th thead tr".split())
LANDMARK_TAGS = {"main", "article", "h1", "th"}

MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|<!--(?:-?>|.*?(?:-->|\Z))|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Python rejects integer strings with thousands of digits; eight digits already exceed the Unicode range.
OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Classes that describe a topic or state, such as tag-cookies or has-sidebar, rather than the element's purpose.
MODIFIER_CLASS_PATTERN = re.compile(r"(?:^|[-_])(?:category|has|is|no|tag|with)[-_]")
DIGITS = b"0123456789"


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    parent: "Element | None" = field(repr=False)
    container: "Element | None" = field(default=None, repr=False)
    """The nearest enclosing container, or the element itself if it is a container."""
    step: str = ""
    """The element's path segment: its tag, id and classes."""
    exact_path: int = 0
    """Hash of the containers' path segments from the root down to this element."""
    path: int = 0
    """Like ``exact_path``, but generalised by stripping digits, which are often page-specific."""
    words: set = field(default_factory=set)
    named_furniture: bool = False
    """Whether a name identifies it as boilerplate (ad-slot), rather than just containing a keyword (related-work)."""
    furniture: bool = False
    doubtful: "Element | None" = field(default=None, repr=False)
    """The enclosing ambiguous block, if any: content that counts as boilerplate only if other pages repeat it."""
    in_article: bool = False
    in_content: bool = False
    in_code: bool = False
    hidden: bool = False
    offset: int = 0
    """Length of the parent's direct text that precedes this element."""
    size: int = 0
    link_size: int = 0
    links: int = 0
    landmarks: set = field(default_factory=set)
    """The ``LANDMARK_TAGS`` among its descendants, plus 'title' for a heading that is a prefix of the page title."""

    @property
    def prose_size(self) -> int:
        return self.size - self.link_size


@dataclass
class Outline:
    elements: list[Element]
    """Elements in document order, so parents precede their children. The first is the document root."""
    pieces: list[tuple[Element, str] | None]
    """Text nodes paired with their parent element; None marks the end of a block."""
    title: str = ""


def parse_outline(markup: str) -> Outline:
    markup, root = OVERLONG_CHARREF_PATTERN.sub(r"&#\1", markup), Element("", None)
    root.container = root
    outline = Outline([root], [])
    stack = [root]
    open_counts = Counter()
    position = 0

    def close_tag(tag: str) -> None:
        while open_counts[tag]:
            closed_tag = stack.pop().tag
            open_counts[closed_tag] -= 1
            if closed_tag == tag:
                break

    while position < len(markup):
        match = MARKUP_PATTERN.search(markup, position)
        if text := html.unescape(markup[position : match.start() if match else None]):
            outline.pieces.append((stack[-1], text))
            stack[-1].size += len(text.strip())
            stack[-1].link_size += len(text.strip()) if open_counts["a"] else 0
            if (
                _in_heading(stack[-1])
                and not text.isspace()
                and outline.title.startswith(" ".join(text.split()))
            ):
                stack[-1].landmarks.add("title")
        position = match.end() if match else len(markup)
        if not match or not match[2]:
            continue
        tag, raw_attributes = match[2].lower(), match[3]
        if tag in LINE_BREAK_TAGS:
            outline.pieces.append(None)
        if match[1]:
            close_tag(tag)
        elif tag in NON_NESTING_TAGS or (
            raw_attributes.endswith("/") and tag not in LINE_BREAK_TAGS | {"a"}
        ):
            continue
        elif tag in RAW_TEXT_TAGS:
            end_match = re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE).search(
                markup, position
            )
            if tag == "title" and not outline.title:
                outline.title = " ".join(
                    html.unescape(markup[position : end_match.start()]).split()
                )
            position = end_match.start()
        else:
            if tag in LINE_BREAK_TAGS or tag == "a":
                close_tag("a" if tag == "a" else "p")
            while stack[-1].tag in IMPLIED_END_TAGS.get(tag, ()):
                close_tag(stack[-1].tag)
            stack.append(_build_element(tag, raw_attributes, stack[-1]))
            outline.elements.append(stack[-1])
            open_counts[tag] += 1
    _mark_boilerplate(outline.elements)
    return outline


def _in_heading(element: Element) -> bool:
    return element.tag in HEADING_TAGS or (
        element.parent is not None and element.parent.tag in HEADING_TAGS
    )


def _build_element(tag: str, raw_attributes: str, parent: Element) -> Element:
    element = Element(tag, parent, parent.container, tag, offset=parent.size)
    if raw_attributes:
        attributes = {
            name: "".join(values)
            for name, *values in ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        attributes = {name.lower(): value for name, value in attributes.items()}
        names = sorted(
            f".{name}"
            for name in attributes.get("class", "").split()
            if not MODIFIER_CLASS_PATTERN.search(name)
        )
        # Only use container ids: the id of a heading or paragraph is an anchor derived from its text.
        names += (
            [f"#{attributes['id']}"]
            if "id" in attributes and tag in CONTAINER_TAGS
            else []
        )
        element.step += "".join(names)
        for name in filter(
            None, [*names, attributes.get("role"), attributes.get("itemprop")]
        ):
            words, is_boilerplate = _classify_name(name)
            element.words.update(words)
            element.named_furniture |= is_boilerplate
        element.hidden = "hidden" in attributes or bool(
            HIDDEN_STYLE_PATTERN.search(attributes.get("style", "").lower())
        )
    if tag in CONTAINER_TAGS:
        element.container, segment = element, element.step.encode()
        element.exact_path = (
            xxhash.xxh64_intdigest(segment, parent.container.exact_path) >> 1
        )
        element.path = (
            xxhash.xxh64_intdigest(
                segment.translate(None, DIGITS), parent.container.path
            )
            >> 1
        )
    return element


def _classify_name(name: str) -> tuple[list[str], bool]:
    """Split a class, id or role into words, and return them with whether the name indicates boilerplate.

    A class is classified by its last non-layout word, or by any strong boilerplate word. An id may be derived
    from a heading, so all of its non-layout words must be boilerplate words.
    """
    words = [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)]
    keywords = [word for word in words if word not in LAYOUT_WORDS]
    if name.startswith("#"):
        return words, bool(keywords) and BOILERPLATE_WORDS.issuperset(keywords)
    return words, not (
        BOILERPLATE_WORDS.isdisjoint(keywords[-1:])
        and STRONG_BOILERPLATE_WORDS.isdisjoint(keywords)
    )


def _mark_boilerplate(elements: list[Element]) -> None:
    """Flag boilerplate elements, after aggregating sizes and landmarks over each element's descendants.

    Outside the content, either a boilerplate keyword or a link list is sufficient. Inside it, both a keyword
    and high link density are required, unless the name itself identifies boilerplate.
    """
    # Sizes still cover only each element's direct text, so this finds the elements that occur mid-sentence.
    mid_sentence = {
        e
        for e in elements[1:]
        if e.parent.tag in PARAGRAPH_TAGS and e.offset < e.parent.size
    }
    for element in reversed(elements[1:]):
        parent = element.parent
        parent.size += element.size
        parent.link_size += element.link_size
        parent.links += element.links + (element.tag == "a")
        parent.landmarks |= element.landmarks | ({element.tag} & LANDMARK_TAGS)
        parent.in_content |= element.tag == "h1" and parent is not elements[0]
    # Page builders wrap everything in widgets, even the title, so "widget" is not a signal on those pages.
    uses_builder = any(
        "widget" in element.words and element.landmarks & {"h1", "title"}
        for element in elements
    )
    for element in elements[1:]:
        parent, words = element.parent, element.words
        element.in_code = parent.in_code or element.tag in CODE_TAGS
        is_exempt = (
            element.in_code
            or element.tag == "main"
            or (uses_builder and words & BOILERPLATE_WORDS == {"widget"})
        )
        is_exempt |= (
            bool(words)
            and parent.in_content
            and _is_styled_content(element, element in mid_sentence)
        )
        name_matches = element.named_furniture and not is_exempt
        has_keyword = bool(words & BOILERPLATE_WORDS) and not is_exempt
        is_link_dense = element.links > 0 and element.link_size >= 0.7 * element.size
        is_link_list = (
            is_link_dense and element.links >= 3 and element.tag in CONTAINER_TAGS
        )
        is_article = not name_matches and (
            element.tag == "article" or bool(words & ARTICLE_WORDS)
        )
        element.in_article = parent.in_article or is_article
        if parent.in_content or element.in_article or element.tag == "main":
            is_candidate = name_matches or (
                has_keyword and is_link_dense and element.tag in CONTAINER_TAGS
            )
            is_ambiguous = is_link_list or (
                has_keyword and parent.in_content and element.tag in LINE_BREAK_TAGS
            )
            element.doubtful = element if is_ambiguous else parent.doubtful
        else:
            is_candidate = has_keyword or is_link_list
        element.in_content |= (
            parent.in_content
            or element.tag in ("article", "main")
            or bool(words & CONTENT_WORDS)
        )
        is_boilerplate = (
            is_candidate or element.tag == "form"
        ) and not _is_page_wrapper(element, elements[0])
        tag_matches = element.tag in BOILERPLATE_TAGS and not (
            element.tag == "button" and _is_whole_heading(element)
        )
        element.furniture = (
            element.hidden or is_boilerplate or (tag_matches and element.tag != "form")
        )
    _unmark_article_wrappers(elements)
    _unmark_titled_content(elements)


def _is_whole_heading(element: Element) -> bool:
    return element.parent.tag in HEADING_TAGS and element.size == element.parent.size


def _is_styled_content(element: Element, is_mid_sentence: bool) -> bool:
    """Return whether an element is content regardless of its name: a data table, a heading or part of a sentence."""
    if element.tag in TABLE_PART_TAGS:
        return True
    if element.words & STRONG_BOILERPLATE_WORDS or element.words & DISCUSSION_WORDS:
        return False
    if element.tag == "table":
        return "th" in element.landmarks and element.prose_size > element.link_size
    return element.tag not in LINE_BREAK_TAGS and (
        is_mid_sentence or _is_whole_heading(element)
    )


def _is_page_wrapper(element: Element, root: Element) -> bool:
    """Detect page-level wrappers. Some sites wrap the whole page in a form, or name a wrapper after its sidebar."""
    content_tags = {"h1"} if element.words & DISCUSSION_WORDS else {"article", "h1"}
    return "main" in element.landmarks or (
        bool(element.landmarks & content_tags) and 2 * element.size > root.size
    )


def _unmark_article_wrappers(elements: list[Element]) -> None:
    """If every article is inside a wrapper flagged as boilerplate, unflag the ancestors of the largest article."""
    boilerplate_depths = {elements[0]: 0}
    articles = []
    for element in elements[1:]:
        can_unmark = not (
            element.hidden
            or element.tag in BOILERPLATE_TAGS
            or element.words & DISCUSSION_WORDS
        )
        if element.parent in boilerplate_depths and (
            not element.furniture or (can_unmark and element.words & WRAPPER_WORDS)
        ):
            boilerplate_depths[element] = (
                boilerplate_depths[element.parent] + element.furniture
            )
            articles += (
                [element]
                if element.in_article and not element.parent.in_article
                else []
            )
    if articles and all(map(boilerplate_depths.get, articles)):
        ancestor = max(articles, key=lambda article: article.size)
        while ancestor := ancestor.parent:
            ancestor.furniture = False


def _unmark_titled_content(elements: list[Element]) -> None:
    """Unflag elements that hold the page title and most of the prose, such as an article with class topic-social.

    Menus and other boilerplate are excluded from the comparison, regardless of their length.
    """
    content, boilerplate_roots = {elements[0]}, []
    for element in elements[1:]:
        if element.parent in content:
            (boilerplate_roots.append if element.furniture else content.add)(element)
    remaining_size = elements[0].prose_size - sum(
        block.prose_size for block in boilerplate_roots
    )
    for block in boilerplate_roots:
        has_title = "title" in block.landmarks or (
            "h1" in block.landmarks and block.tag in ("article", "form")
        )
        can_unmark = not (
            block.hidden
            or block.tag in BOILERPLATE_TAGS - {"form"}
            or block.words & TITLE_CONTAINER_WORDS
        )
        block.furniture = not (
            has_title and can_unmark and block.prose_size > remaining_size
        )
