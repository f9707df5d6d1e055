"""Split an HTML page into text lines, one per block, and classify each line based on its markup."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Line kinds: boilerplate, body text of a marked-up article, or undetermined from the markup.
FURNITURE, PROSE, UNMARKED = range(3)

# Elements whose content is neither parsed as markup nor included in the page text.
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe|template"

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote td th caption figcaption".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form dialog button select svg".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "html body main article section div nav menu header footer aside form dialog fieldset ul ol dl table thead tbody "
    "tfoot tr figure details summary address center hgroup br hr".split()
)

# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Class, id and role keywords that indicate boilerplate. Layout modifiers such as "has-sidebar" are excluded.
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?<!tag-)(?<!category-)"
    r"(?:ad|ads|advert\w*|sponsor\w*|promo|banner|nav|navbar|navigation|menu|breadcrumbs?|pagination|masthead|footer"
    r"|contentinfo|sidebar|complementary|widget|related|share|social|cookies?|consent|notice|newsletter|subscribe"
    r"|popup|modal|comments?|replies)(?![a-z])"
)
_HEADER_NAME = re.compile(r"(?<![\w-])(?:(?:site|page|top|main)[-_])?header(?![\w-])")

# Every alternative can terminate at end of input, so malformed markup is still parsed in a single pass.
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({_RAW_TEXT_TAGS})(?=[\s/>]).*?(?:</\1\s*>|\Z)|<[!?][^>]*+>?"""
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|([^<]++|<)""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")


class _ElementContext(NamedTuple):
    """Parser state for text inside an open element. ``region`` is 2 in an article, 1 in main, and 0 otherwise."""

    tag: str = ""
    block: str = ""
    region: int = 0
    is_furniture: bool = False
    is_link: bool = False


def extract_page_lines(html: str) -> list[tuple[str, int]]:
    """Return the page's non-empty lines in order, as ``(text, kind)`` tuples.

    Character references are decoded and whitespace is collapsed. If the page has an article region, or failing that a
    main region, everything outside it is boilerplate. On other pages, link-only lines count as boilerplate.
    """
    lines = _parse_lines_with_context(html)
    region = max((ctx.region for _, ctx in lines if not ctx.is_furniture), default=0)

    def classify_line(ctx: _ElementContext) -> int:
        if (
            ctx.is_furniture
            or ctx.region < region
            or (ctx.is_link and not region and ctx.block != "h1")
        ):
            return FURNITURE
        return PROSE if region and ctx.block in _PROSE_TAGS else UNMARKED

    return [(text, classify_line(ctx)) for text, ctx in lines]


def _parse_lines_with_context(html: str) -> list[tuple[str, _ElementContext]]:
    lines = []
    text_runs = []
    stack = [_ElementContext()]
    open_tags = Counter()

    def flush_line() -> None:
        """Emit the buffered text as a line. Inline boilerplate, such as a button, is emitted as a separate line."""
        for is_boilerplate in sorted({ctx.is_furniture for _, ctx in text_runs}):
            runs = [
                (text, ctx)
                for text, ctx in text_runs
                if ctx.is_furniture == is_boilerplate
            ]
            if line := " ".join("".join(text for text, _ in runs).split()):
                non_links = (
                    ctx
                    for text, ctx in runs
                    if not ctx.is_link and any(map(str.isalnum, text))
                )
                lines.append(
                    (
                        line,
                        next(non_links, None)
                        or max((ctx for _, ctx in runs), key=lambda c: c.is_link),
                    )
                )
        text_runs.clear()

    def close_element(tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = stack.pop().tag
            open_tags[closed_tag] -= 1

    for _, is_end_tag, tag, raw_attrs, text in _TOKEN.findall(html):
        if text:
            text_runs.append((unescape(text), stack[-1]))
        elif tag := tag.lower():
            if text_runs and tag in _BLOCK_TAGS:
                flush_line()
            if is_end_tag:
                if open_tags[tag]:
                    close_element(tag)
                continue
            while tag in _IMPLICITLY_CLOSED_BY.get(stack[-1].block, ()):
                close_element(stack[-1].block)
            if tag not in _VOID_TAGS and not (
                raw_attrs.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
            ):
                stack.append(_build_child_context(stack[-1], tag, raw_attrs))
                open_tags[tag] += 1
    flush_line()
    return lines


def _build_child_context(
    parent: _ElementContext, tag: str, raw_attrs: str
) -> _ElementContext:
    attrs = (
        {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attrs.lower())
        }
        if raw_attrs
        else {}
    )
    role = attrs.get("role")
    region = 2 if "article" in (tag, role) else 1 if "main" in (tag, role) else 0
    # Some sites wrap the whole page in a form or a container with a boilerplate name, so main resets the flag.
    is_boilerplate = region != 1 and (
        parent.is_furniture or _is_boilerplate(tag, attrs, parent.region)
    )
    block = tag if tag in _BLOCK_TAGS else parent.block
    return _ElementContext(
        tag,
        block,
        max(region, parent.region),
        is_boilerplate,
        parent.is_link or tag == "a",
    )


def _is_boilerplate(tag: str, attrs: dict[str, str], region: int) -> bool:
    """Return whether an element is boilerplate. Headers inside an article are exempt because they contain its title."""
    if tag in _BOILERPLATE_TAGS:
        return tag != "header" or region < 2
    if not attrs or tag in ("html", "body"):
        return False
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        return True
    names = " ".join(attrs[name] for name in ("class", "id", "role") if name in attrs)
    return bool(
        names
        and (
            _BOILERPLATE_NAME.search(names)
            or (region < 2 and _HEADER_NAME.search(names))
        )
    )
