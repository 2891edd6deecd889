"""Tags and text of HTML pages, told apart as browsers do, in time linear in a page's length whatever it holds."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from html import unescape
from typing import NamedTuple

TAG = re.compile(r"""<(/?)([A-Za-z][^\s/>]*+)((?:[^=>]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
OPENED = re.compile(r"</?[A-Za-z]")
COMMENT_END = re.compile("--!?>")
ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
RAW = set("script style textarea title iframe noembed noframes xmp".split())
"""Elements that hold text only, up to their end tag."""
LONG_NUMBER = re.compile(r"&#(?:[0-9]{9,}|[xX][0-9a-fA-F]{9,});?")


class Tag(NamedTuple):
    name: str
    ends: bool
    attributes: str

    @property
    def empty(self) -> bool:
        return self.attributes.endswith("/")

    def values(self, names: set[str]) -> Iterator[str]:
        """The values of the attributes with one of ``names``."""
        for name, *quoted in ATTRIBUTE.findall(self.attributes):
            if name.lower() in names:
                yield decoded("".join(quoted))


def decoded(text: str) -> str:
    """``text`` with its character references resolved; a number beyond Unicode stands for U+FFFD."""
    return unescape(LONG_NUMBER.sub("\N{REPLACEMENT CHARACTER}", text)) if "&" in text else text


@cache
def end_of(name: str) -> re.Pattern:
    return re.compile(rf"</{name}(?=[\s/>])", re.I)


def markup(html: str) -> Iterator[Tag | str]:
    """The tags of a page and the text between them. Comments, declarations and a tag left unfinished at the end are neither."""
    text_from = at = 0
    while (start := html.find("<", at)) >= 0:
        tag = TAG.match(html, start)
        if tag:
            end = tag.end()
        elif html.startswith("<!--", start):
            comment = COMMENT_END.search(html, start + 2)
            end = comment.end() if comment else len(html)
        elif html.startswith(("<!", "<?", "</"), start) or OPENED.match(html, start):
            end = len(html) if OPENED.match(html, start) else html.find(">", start) + 1 or len(html)
        else:
            at = start + 1
            continue
        if text_from < start:
            yield decoded(html[text_from:start])
        text_from = at = end
        if tag:
            found = Tag(tag[2].lower(), bool(tag[1]), tag[3])
            yield found
            if found.name in RAW and not found.ends and not found.empty:
                closing = end_of(found.name).search(html, end)
                at = closing.start() if closing else len(html)
                if end < at:
                    yield decoded(html[end:at]) if found.name in ("textarea", "title") else html[end:at]
                text_from = at
    if text_from < len(html):
        yield decoded(html[text_from:])
