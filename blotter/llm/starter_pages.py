"""A small labelled dataset of synthetic pages, for users without their own training data.

Each page is an article surrounded by randomly chosen boilerplate. The same components are rendered
in three markup styles, so a decision tree learns to work both with and without markup hints. The
words are placeholders: only the word count matters.
"""

import random

from pyspark.sql import DataFrame, SparkSession

from blotter.plans.frames import create_local_df

NUM_PAGES = 400

# HTML5 landmarks, semantic class names, or (for half of the pages) random class names.
_MARKUP_STYLES = ("landmarks", "anonymous", "classes", "anonymous")
_COMMENT_TEMPLATES = (
    "<div><p>{}</p><p>{}</p></div>",
    "<div><b>{}</b><p>{}</p></div>",
    "<div><div>{}</div><div>{}</div></div>",
)
_LANDMARK_TAGS = {
    "article": "article",
    "header": "header",
    "menu": "nav",
    "sidebar": "aside",
    "footer": "footer",
}


def generate_synthetic_pages(
    spark: SparkSession, num_pages: int = NUM_PAGES, seed: int = 0
) -> DataFrame:
    """Generate one row per synthetic page, with its ``html`` and main ``text``."""
    rng = random.Random(seed)
    pages = (
        _SyntheticPage(rng, _MARKUP_STYLES[i % len(_MARKUP_STYLES)])
        for i in range(num_pages)
    )
    rows = [(page.html, "\n".join(page.main_text)) for page in pages]
    return create_local_df(spark, rows, "html string, text string")


class _SyntheticPage:
    def __init__(self, rng: random.Random, markup_style: str):
        self._draw = rng
        self._manner = markup_style
        self.main_text = []
        self._is_named = markup_style in ("landmarks", "classes")
        above = self._some("notice", "header", "menu", "menu", "notice", "advert")
        extras = ["related", "comments", "sidebar", "newsletter", "notice"]
        below = self._some(*rng.sample(extras, len(extras)))
        body = above + self._article() + below + self._some("footer")
        self.html = f"<title>{self.main_text[0]}</title><body>{body}</body>"

    def _article(self) -> str:
        rng = self._draw
        title = self._kept(rng.choice(["h1", "h1", "h2"]), 1, 12)
        if self._is_named and rng.random() < 0.4:
            summary = self._kept("p", 8, 30) if rng.random() < 0.5 else ""
            title = self._box("header", title + summary + self._some("byline"))
        tag = rng.choice(["p", "p", "p", "div"])
        omit_wrapper = rng.random() < 0.3
        if omit_wrapper:
            return title + self._section(tag if self._is_named else "p")
        sections = [self._section(tag) for _ in range(rng.choice([1, 1, 2, 3]))]
        wrap_start = rng.randrange(2)
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
            sections[wrap_start:] = [
                self._box("text", section) for section in sections[wrap_start:]
            ]
        trailing_boilerplate = self._some(
            "share", "comments", *["footer"] * self._is_named
        )
        return self._box("article", title + "".join(sections) + trailing_boilerplate)

    def _section(self, tag: str) -> str:
        rng, blocks = self._draw, []
        for _ in range(rng.choice([1, 2, 3, 5, 9])):
            blocks.append(
                self._kept(tag, *rng.choice([(1, 4), (4, 20), (20, 60), (40, 200)]))
            )
            random_value = rng.random()
            if random_value < 0.1:
                blocks.append(self._kept("h2", 1, 8) + self._kept(tag, 15, 90))
            elif random_value < 0.18:
                items = "".join(
                    self._kept("li", 1, 15) for _ in range(rng.randint(2, 5))
                )
                blocks.append(f"<ul>{items}</ul>")
            elif random_value < 0.28:
                blocks.append(
                    self._kept(rng.choice(["blockquote", "pre", "div"]), 1, 80)
                )
            elif random_value < 0.36:
                blocks.append(
                    self._furniture(rng.choice(["advert", "related", "share"]))
                )
        return "".join(blocks)

    def _furniture(self, component: str) -> str:
        rng = self._draw
        words = self._words
        link = self._link
        item_range = range(rng.randint(2, 6))
        words_or_link = rng.choice([words, link])
        match component:
            case "menu" | "related":
                links = (
                    f"<li>{link(1, 2 if component == 'menu' else 9)}</li>"
                    for _ in item_range
                )
                inner_html = f"<ul>{''.join(links)}</ul>"
            case "header":
                tag = rng.choice(["h1", "div"])
                tagline = rng.choice(["", words(2, 12)])
                inner_html = f"<{tag}>{words_or_link(1, 6)}</{tag}><p>{tagline}</p>"
                component = rng.choice(["header", "masthead"])
            case "sidebar":
                inner_html = f"<h3>{words(1, 8)}</h3><p>{words(8, 50)}</p>{self._furniture('related')}"
            case "comments":
                template = rng.choice(_COMMENT_TEMPLATES)
                comments = (
                    template.format(words_or_link(1, 5), words(3, 70))
                    for _ in item_range
                )
                inner_html = f"<h3>{words(1, 8)}</h3>{''.join(comments)}"
            case "newsletter":
                inner_html = f"<form><p>{words(4, 25)}</p><input><button>{words(1, 2)}</button></form>"
            case "share":
                inner_html = rng.choice([" ", " | "]).join(
                    link(1, 2) for _ in item_range
                )
            case "advert":
                inner_html = words_or_link(2, 25) if self._is_named else link(2, 25)
            case "byline":
                inner_html = f"{words(1, 4)} {link(2, 2)}"
            case _:
                extra_html = rng.choice(
                    ["", words(2, 30), f"{link(1, 2)} {link(1, 2)}"]
                )
                inner_html = (
                    f"{rng.choice(['', '<p>'])}{words(3, 60)}<p>{extra_html}</p>"
                )
        # Even pages with semantic markup give some link lists a generic class name.
        use_generic_class = (
            component in ("menu", "related", "share") and rng.random() < 0.3
        )
        return self._box("links" if use_generic_class else component, inner_html)

    def _some(self, *components: str) -> str:
        return "".join(
            self._furniture(component)
            for component in components
            if self._draw.random() < 0.45
        )

    def _box(self, component: str, inner_html: str) -> str:
        tag = (
            _LANDMARK_TAGS.get(component, "div")
            if self._manner == "landmarks"
            else "div"
        )
        class_name = component if self._is_named else f"x{self._draw.randrange(10**6)}"
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _kept(self, tag: str, min_words: int, max_words: int) -> str:
        """Append a block to ``main_text`` and return its HTML, sometimes with linked words."""
        self.main_text.append(self._words(min_words, max_words))
        words = self.main_text[-1].split()
        link_densities = (
            [0] * 9 + [0.1, 0.2, 0.4] + [0.7, 1] * (tag in ("p", "h1", "h2"))
        )
        num_linked = int(len(words) * self._draw.choice(link_densities))
        return f"<{tag}><a>{' '.join(words[:num_linked])}</a> {' '.join(words[num_linked:])}</{tag}>"

    def _link(self, min_words: int, max_words: int) -> str:
        return f"<a>{self._words(min_words, max_words)}</a>"

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._draw.randint(min_words, max_words)
        return " ".join([f"w{self._draw.randrange(10**9)}", *["w"] * (count - 1)])
