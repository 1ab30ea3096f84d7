"""Generate training labels for the block labeller without manual annotation.

Pages with landmark elements are labelled from their own markup. Those examples do not cover pages
without landmarks, so their words are also used to generate synthetic pages: random layouts with
known labels, whose sections are identified by semantic elements, by class names or not at all.
"""

import random
from collections.abc import Sequence
from typing import NamedTuple

from orbitmart.llm.html_blocks import Block, split_blocks

Example = tuple[list[Block], list[bool]]


class BoilerplateSpec(NamedTuple):
    """The HTML element, typical class names and typical words for one type of boilerplate."""

    element: str
    names: str
    words: str


BOILERPLATE_SPECS = {
    "menu": BoilerplateSpec(
        "nav",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination pager",
        "home about contact news login search next previous",
    ),
    "header": BoilerplateSpec(
        "header", "header masthead banner logo topbar brand", "welcome skip sign"
    ),
    "footer": BoilerplateSpec(
        "footer",
        "footer foot copyright legal contentinfo colophon",
        "copyright rights reserved privacy terms imprint",
    ),
    "sidebar": BoilerplateSpec(
        "aside",
        "sidebar side aside widget related recommended popular teaser complementary",
        "related popular recent more archive trending",
    ),
    "notice": BoilerplateSpec(
        "dialog",
        "cookie cookies consent notice alert popup modal gdpr",
        "cookies accept consent agree policy settings",
    ),
    "advert": BoilerplateSpec(
        "aside",
        "ad ads advert advertisement sponsor sponsored promo",
        "advertisement sponsored buy offer sale",
    ),
    "form": BoilerplateSpec(
        "form",
        "form newsletter subscribe signup search login",
        "subscribe newsletter email submit password",
    ),
    "sharing": BoilerplateSpec(
        "aside", "share sharing social tags", "share tweet print follow tags"
    ),
    "comments": BoilerplateSpec(
        "section",
        "comments comment replies reply responses discussion",
        "comments reply says wrote ago",
    ),
}
ARTICLE_CLASS_NAMES = "article content post entry story main text body prose".split()
NEUTRAL_CLASS_NAMES = (
    "container wrapper wrap page row col inner box site layout".split()
)

_ARTICLE_FEATURES = frozenset(["article", "main", ".main"])
_BOILERPLATE_FEATURES = frozenset(
    ["nav", "header", "footer", "aside", "dialog", "form", "button"]
    + [f".{name}" for spec in BOILERPLATE_SPECS.values() for name in spec.names.split()]
)
# Class names that encode a synthetic page's labels. Stripped before training to avoid leakage.
_IS_ARTICLE = "isarticle"
_IS_FURNITURE = "isfurniture"


def landmark_example(page: str) -> Example | None:
    """Label a page from its ``article`` or ``main`` element, or return None if neither has text."""
    blocks = split_blocks(page)
    labels = [
        not _ARTICLE_FEATURES.isdisjoint(block.marks)
        and _BOILERPLATE_FEATURES.isdisjoint(block.marks)
        for block in blocks
    ]
    return (blocks, labels) if any(labels) else None


def generate_synthetic_example(words: Sequence[str], rng: random.Random) -> Example:
    """Generate a labelled page with a random layout, filled with slices of ``words``."""
    blocks, labels = [], []
    label_markers = (f".{_IS_ARTICLE}", f".{_IS_FURNITURE}")
    for block in split_blocks(_LayoutGenerator(words, rng).page()):
        labels.append(
            label_markers[0] in block.marks and label_markers[1] not in block.marks
        )
        blocks.append(
            block._replace(
                marks=tuple(m for m in block.marks if m not in label_markers)
            )
        )
    return blocks, labels


class _LayoutGenerator:
    def __init__(self, words: Sequence[str], rng: random.Random):
        self.words, self.chance = words, rng
        self.style = rng.choices(["elements", "names", "bare"], [4, 4, 2])[0]
        self.in_cells = self.style == "names" and rng.random() < 0.2

    def page(self) -> str:
        top = self._some(
            "notice", "header", "menu", "menu", "form", "advert", "sidebar"
        )
        after_article = self._some(
            "sharing", "advert", "comments", "comments", "sidebar", "form"
        )
        bottom = self._some("sidebar", "advert", "menu", "footer", "footer", "notice")
        middle = (
            self._some("menu", "advert", odds=0.15) + self._article() + after_article
        )
        if self.style != "bare" and self.chance.random() < 0.4:
            middle = self._element(
                self._tag("main"), self.chance.choice(ARTICLE_CLASS_NAMES), middle
            )
        page = self._wrapped(top + self._wrapped(middle) + bottom)
        wrap_in_form = self.style != "bare" and self.chance.random() < 0.15
        return f"<form>{page}</form>" if wrap_in_form else page

    def _article(self) -> str:
        paragraph_tag = "div" if self.chance.random() < 0.15 else "p"
        builders = [
            lambda: f"<{paragraph_tag}>{self._prose()}</{paragraph_tag}>",
            lambda: "<h{0}>{1}</h{0}>".format(
                self.chance.randint(2, 4), self._text(1, 8)
            ),
            lambda: self._list(
                self.chance.choice(["ul", "ol"]), "li", lambda: self._text(1, 20)
            ),
            lambda: f"<blockquote>{self.chance.choice(['', '<p>'])}{self._prose()}</blockquote>",
            lambda: f"<pre>{self._text(3, 30)}</pre>",
            lambda: f"<table>{self._list('tr', 'td', lambda: self._text(1, 6))}</table>",
            lambda: f"<figure><figcaption>{self._text(3, 15)}</figcaption></figure>",
        ]
        n_blocks = int(self.chance.expovariate(1 / 6))
        body = [
            build()
            for build in self.chance.choices(
                builders, [24, 3, 2, 1, 1, 1, 1], k=n_blocks
            )
        ]
        body.append(builders[0]())
        title = f"<h1>{self._text(1, 12)}</h1>" if self.chance.random() < 0.9 else ""
        tag = self._tag(self.chance.choice(["article", "article", "main"]))
        if tag == "article" and self.chance.random() < 0.2:
            title = f"<header>{title}</header>"
        if self.style != "bare":
            # Articles can also mention cookies or rights, so the model must not rely on words alone.
            keywords = self.chance.choice(
                list(BOILERPLATE_SPECS.values())
            ).words.split()
            distractor = " ".join(
                self.chance.choices(keywords, k=self.chance.randint(1, 6))
            )
            inline_boilerplate = self._some(
                "advert", "sidebar", "form", "notice", "menu", odds=0.15
            )
            for fragment in (
                f"<{paragraph_tag}>{distractor}</{paragraph_tag}>",
                inline_boilerplate,
            ):
                body.insert(self.chance.randint(0, len(body)), fragment)
            body.append(self._some("sharing", "footer", "comments", odds=0.15))
        class_name = self.chance.choice(ARTICLE_CLASS_NAMES)
        return self._element(
            tag, class_name, title + self._wrapped("".join(body)), _IS_ARTICLE
        )

    def _furniture(self, kind: str) -> str:
        spec = BOILERPLATE_SPECS[kind]

        def make_line(max_words: int) -> str:
            keywords = self.chance.choices(
                spec.words.split(), k=self.chance.randint(0, 2)
            )
            return " ".join([*keywords, self._text(not keywords, max_words)])

        def make_comment() -> str:
            author = f"<div><a>{make_line(2)}</a> {make_line(3)}</div>"
            show_author = self.style == "bare" or self.chance.random() < 0.6
            return f"{author * show_author}<p>{self._prose()}</p>"

        heading = f"<h3>{make_line(3)}</h3>" * self.chance.randint(0, 1)
        links = self._list(
            "ul", "li", lambda: f"<a>{make_line(2 if kind == 'menu' else 8)}</a>"
        )
        link_row = " | ".join(f"<a>{make_line(2)}</a>" for _ in range(4))
        note = self.chance.choice(["{}", "<p>{}</p>"]).format(
            make_line(12 if self.style == "bare" else self.chance.choice([12, 60]))
        )
        variants = {
            "menu": [links, links, link_row],
            "header": [
                f"<h1><a>{make_line(3)}</a></h1>",
                f"<h1>{make_line(3)}</h1>{note}",
                note + links,
            ],
            "form": [
                f"{note}<label>{make_line(3)}</label><button>{make_line(1)}</button>"
            ],
            "comments": [
                heading + self._list("div", self._tag("article"), make_comment)
            ],
        }.get(
            kind, [note, note, heading + note, heading + links, link_row, note + links]
        )
        class_name = self.chance.choice(spec.names.split())
        tag = self._tag(spec.element)
        return self._element(
            tag, class_name, self._wrapped(self.chance.choice(variants)), _IS_FURNITURE
        )

    def _some(self, *kinds: str, odds: float = 0.35) -> str:
        return "".join(
            self._furniture(kind) for kind in kinds if self.chance.random() < odds
        )

    def _tag(self, element: str) -> str:
        return (
            element
            if self.style == "elements" and self.chance.random() < 0.7
            else "div"
        )

    def _element(
        self, tag: str, class_name: str, content: str, label_marker: str = ""
    ) -> str:
        use_tag_only = tag not in ("div", "section") and self.chance.random() < 0.7
        if self.style == "bare" or use_tag_only:
            class_name = ""
        elif self.chance.random() < 0.3:
            class_name = f"{self.chance.choice(ARTICLE_CLASS_NAMES + NEUTRAL_CLASS_NAMES)}-{class_name}"
        if self.in_cells:
            return (
                f'<table><tr><td class="{class_name} {label_marker}">{content}</table>'
            )
        return f'<{tag} class="{class_name} {label_marker}">{content}</{tag}>'

    def _wrapped(self, content: str) -> str:
        if self.chance.random() < 0.7:
            return content
        tag = self.chance.choice(["div", "div", "div", "section"])
        return self._element(tag, self.chance.choice(NEUTRAL_CLASS_NAMES), content)

    def _list(self, list_tag: str, item_tag: str, make_item) -> str:
        items = (
            f"<{item_tag}>{make_item()}</{item_tag}>"
            for _ in range(self.chance.randint(1, 6))
        )
        return f"<{list_tag}>{''.join(items)}</{list_tag}>"

    def _prose(self) -> str:
        text = self._text(1, self.chance.choice([5, 40, 80, 150]))
        link = f" <a>{self._text(1, 4)}</a> {self._text(1, 20)}"
        return text + link * (self.chance.random() < 0.2)

    def _text(self, min_words: int, max_words: int) -> str:
        start = self.chance.randrange(len(self.words))
        return " ".join(
            self.words[start : start + self.chance.randint(min_words, max_words)]
        )
