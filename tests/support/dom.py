"""A minimal DOM built on the standard library's HTML parser, used to cross-check the regexes run in Spark."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID_ELEMENTS = {"br", "hr", "img", "input", "link", "meta"}
BLOCK_ELEMENTS = {"div", "p", "pre", "table"}


@dataclass
class Node:
    name: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Node | str"] = field(default_factory=list)

    def descendants(self) -> Iterator["Node | str"]:
        for child in self.children:
            yield child
            if isinstance(child, Node):
                yield from child.descendants()

    def every(self, *tags: str) -> list["Node"]:
        return [
            node
            for node in self.descendants()
            if isinstance(node, Node) and (not tags or node.name in tags)
        ]

    def first(
        self,
        tag: str,
        predicate: Callable[[dict[str, str]], bool] = lambda attributes: True,
    ) -> "Node | None":
        return next(
            (node for node in self.every(tag) if predicate(node.attributes)), None
        )

    def text(self) -> str:
        return "".join(node for node in self.descendants() if isinstance(node, str))

    def trimmed_text(self) -> str:
        return "".join(
            node.strip() for node in self.descendants() if isinstance(node, str)
        )


class _TreeBuilder(HTMLParser):
    def __init__(self, as_written: bool) -> None:
        super().__init__()
        self.as_written = as_written
        self.open = [Node("")]

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_ELEMENTS and self.open[-1].name == "p" and not self.as_written:
            self.open.pop()
        node = Node(tag, {name: value or "" for name, value in reversed(attrs)})
        self.open[-1].children.append(node)
        if tag not in VOID_ELEMENTS:
            self.open.append(node)

    def handle_endtag(self, tag):
        if any(node.name == tag for node in self.open):
            while self.open.pop().name != tag:
                continue

    def handle_data(self, data):
        if self.open[-1].name not in ("script", "style"):
            self.open[-1].children.append(data)


def parse(html: str | None, as_written: bool = False) -> Node:
    """Parse HTML into a tree. As in a browser, a block element closes an open `<p>`, unless `as_written` is set."""
    builder = _TreeBuilder(as_written)
    builder.feed(html or "")
    builder.close()
    return builder.open[0]
