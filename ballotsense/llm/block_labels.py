"""Main text of web pages by a recurrent labeller of their text blocks.

A page is a sequence of blocks. Each becomes a vector of its hashed tag path (tags, classes,
ids) and hashed words. A bidirectional LSTM reads the sequence both ways, so that each
block is judged as main text or not with the whole page in view.

The labeller learns from pages with known answers: layouts drawn at random from common
ways to mark articles and what surrounds them, filled with words from a bounded sample
(``SAMPLE`` pages, ``LENT`` words each) of the table at hand.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotsense.llm.page_blocks import text_blocks
from ballotsense.sources.tables import read_table

SAMPLE, LENT = 200, 500
TRAINING_PAGES = 800
PATH, WORDS, OTHER, HIDDEN = 96, 24, 5, 16
SPLIT_NAMES = re.compile(r"[^a-z0-9]+")
#: Blocks (with padding) that the labeller reads together.
AT_ONCE = 60_000

ARTICLE_BOXES = ("article", "main", 'div class="content"', 'div class="post-content"', 'div class="entry-content"',
                 'div id="main"', 'section class="story"', 'div class="article-body"', 'div role="main"', "div", "section")
OTHER_BOXES = ("header", "footer", "aside", 'div class="header"', 'div id="footer"', 'div class="sidebar"', 'div class="ad"',
               'div class="ads banner"', 'div class="promo"', 'div class="cookie-notice"', 'div id="consent"', 'div class="newsletter"',
               'div class="related"', 'div class="share"', 'section class="comments"', 'div id="comments"', 'div class="widget"',
               'div class="notice"', 'div class="sponsored"', 'div class="copyright"')
#: Boxes whose names say nothing; what they hold is told by its place and wording.
PLAIN_BOXES = ("div", "p", 'div id="bottom"', 'div id="end"', 'div class="row"', 'div class="small"', "center", 'div class="wrap"')
MENUS = ("nav", 'div class="menu"', 'ul class="nav"', 'div class="breadcrumbs"', 'div id="navigation"', 'div class="tags"')


@lru_cache(maxsize=100_000)
def path_vector(path: tuple[str, ...]) -> np.ndarray:
    """Hashed names along the path; the innermost element also counts by its place."""
    v = np.zeros(PATH, np.float32)
    for element in path:
        for name in SPLIT_NAMES.split(element):
            v[zlib.crc32(name.encode()) % (PATH - 16)] = 1
    v[PATH - 16 + zlib.crc32(path[-1].split()[0].encode() if path else b"") % 16] = 1
    return v


def page_matrix(blocks: list[tuple[tuple[str, ...], str, float]]) -> np.ndarray:
    """One row per block: its path, its words hashed by the sum of their bytes, and its shape."""
    texts = [text for _, text, _ in blocks]
    data = np.frombuffer(("\n".join(texts)).lower().encode(), np.uint8)
    solid = data > 32
    starts = np.flatnonzero(solid & ~np.concatenate([[False], solid[:-1]]))
    sums = np.add.reduceat(data * solid, starts, dtype=np.uint32)
    block = np.cumsum(data == 10)[starts]
    shares = np.bincount(block * WORDS + sums % WORDS, minlength=len(blocks) * WORDS).reshape(-1, WORDS)
    n = np.maximum(1, shares.sum(axis=1))
    other = [[linked for _, _, linked in blocks], np.minimum(n, 200) / 50, np.log1p(n) / 4,
             [t[-1] in ".!?" for t in texts], np.ones(len(n))]
    return np.hstack([[path_vector(p) for p, _, _ in blocks], shares / n[:, None], np.array(other).T]).astype(np.float32)


def turned(x: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each sequence of ``x`` (steps, sequences, values) in reverse order, padding kept at the end."""
    steps = np.arange(len(x))[:, None]
    return x[np.where(steps < sizes, sizes - 1 - steps, steps), np.arange(x.shape[1])]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def run_cell(w: np.ndarray, x: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Hidden states of an LSTM over ``x``. ``w``: input, hidden and no bias (a constant input serves)."""
    n = x.shape[1]
    h = c = np.zeros((n, HIDDEN), np.float32)
    inputs = (x.reshape(-1, x.shape[2]) @ w[: x.shape[2]]).reshape(len(x), n, 4 * HIDDEN)
    out = np.empty((len(x), n, HIDDEN), np.float32)
    for t, z in enumerate(inputs):
        z = z + h @ w[x.shape[2] :]
        gates, new = sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
        i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
        before, h_before = c, h
        c = f * c + i * new
        squashed = np.tanh(c)
        h = out[t] = o * squashed
        if keep is not None:
            keep.append((i, f, o, new, before, squashed, h_before))
    return out


def cell_gradient(w: np.ndarray, x: np.ndarray, kept: list, d_out: np.ndarray) -> np.ndarray:
    """Gradient of the loss by ``w``, from its gradient by the hidden states."""
    d_w = np.zeros_like(w)
    d_h = d_c = np.zeros_like(d_out[0])
    for t in reversed(range(len(x))):
        i, f, o, new, before, squashed, h_before = kept[t]
        d_h = d_h + d_out[t]
        d_c = d_c + d_h * o * (1 - squashed**2)
        d_z = np.hstack([d_c * new * i * (1 - i), d_c * before * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - new**2)])
        d_w[: x.shape[2]] += x[t].T @ d_z
        d_w[x.shape[2] :] += h_before.T @ d_z
        d_h, d_c = d_z @ w[x.shape[2] :].T, d_c * f
    return d_w


class Labeller:
    """Weights of both directions and of the output; sequences are padded at the end."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        size = PATH + WORDS + OTHER
        self.weights = [rng.normal(0, 0.1, (size + HIDDEN, 4 * HIDDEN)).astype(np.float32) for _ in range(2)]
        self.weights.append(rng.normal(0, 0.1, 2 * HIDDEN + 1).astype(np.float32))

    def margins(self, x: np.ndarray, sizes: np.ndarray, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Score of every block, positive for main text, and the states that it comes from."""
        ahead, back, last = self.weights
        forth = run_cell(ahead, x, keep and keep[0])
        states = np.concatenate([forth, turned(run_cell(back, turned(x, sizes), keep and keep[1]), sizes)], axis=2)
        return states @ last[:-1] + last[-1], states

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], rounds: int = 10, batch: int = 40) -> None:
        """Adam on the logistic loss of single blocks."""
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        order, step = sorted(range(len(pages)), key=lambda i: len(pages[i])), 0
        groups = [order[i : i + batch] for i in range(0, len(order), batch)]
        for r in range(rounds):
            random.Random(r).shuffle(groups)
            for group in groups:
                x, sizes = padded([pages[i] for i in group])
                y = padded([labels[i][:, None] for i in group])[0][..., 0]
                kept: tuple[list, list] = ([], [])
                margin, states = self.margins(x, sizes, kept)
                real = np.arange(len(x))[:, None] < sizes
                d = ((sigmoid(margin) - y) * real / real.sum()).astype(np.float32)
                d_states = d[..., None] * self.weights[2][:-1]
                gradients = [cell_gradient(self.weights[0], x, kept[0], d_states[..., :HIDDEN]),
                             cell_gradient(self.weights[1], turned(x, sizes), kept[1], turned(d_states[..., HIDDEN:], sizes)),
                             np.append((states * d[..., None]).sum(axis=(0, 1)), d.sum())]
                step += 1
                for w, g, (m, v) in zip(self.weights, gradients, moments):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)

    def main_text(self, pages: list[str]) -> list[str]:
        """Main text of each page: its blocks so labelled, joined by spaces."""
        blocks = [list(text_blocks(p)) for p in pages]
        texts = [""] * len(pages)
        order, low = sorted((i for i, b in enumerate(blocks) if b), key=lambda i: len(blocks[i])), 0
        while low < len(order):
            high = low + 1
            while high < len(order) and (high - low + 1) * len(blocks[order[high]]) <= AT_ONCE:
                high += 1
            group = order[low:high]
            x, sizes = padded([page_matrix(blocks[i]) for i in group])
            margin = self.margins(x, sizes)[0]
            for column, i in enumerate(group):
                texts[i] = " ".join(b[1] for b, m in zip(blocks[i], margin[:, column]) if m > 0)
            low = high
        return texts


def padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(s) for s in sequences])
    x = np.zeros((sizes.max(), len(sequences), sequences[0].shape[1]), np.float32)
    for i, s in enumerate(sequences):
        x[: len(s), i] = s
    return x, sizes


def drawn_page(rng: random.Random, words: list[str]) -> list[tuple[str, bool]]:
    """A made-up page for training, as pieces of HTML and whether each holds main text."""
    def text(low: int, high: int) -> str:
        start, n = rng.randrange(len(words)), rng.randint(low, high)
        # Now and then one word over and over, as in careless pages.
        some = [words[start]] * n if rng.random() < 0.03 else (words * 2)[start : start + n]
        return " ".join(some) + rng.choice((".", ".", ".", "", "!", "?"))

    def box(tag: str, inside: list[tuple[str, bool]]) -> list[tuple[str, bool]]:
        return [(f"<{tag}>", False), *inside, (f"</{tag.split()[0]}>", False)]

    def menu() -> list[tuple[str, bool]]:
        items = [(f'<li><a href="/x">{text(1, 4)}</a></li>', False) for _ in range(rng.randint(2, 9))]
        return box(rng.choice(MENUS), [("<ul>", False), *items, ("</ul>", False)])

    def extra() -> list[tuple[str, bool]]:
        if rng.random() < 0.1:
            return box("form", [(f"<label>{text(1, 4)}</label><button>{text(1, 2)}</button>", False)])
        tag = rng.choice(("p", "div", "span", "li"))
        inside = [(f"<{tag}>{text(1, 40)}</{tag}>" if rng.random() < 0.6 else text(1, 40), False)
                  for _ in range(rng.randint(1, 4))]
        return box(rng.choice(OTHER_BOXES), inside)

    def rights() -> list[tuple[str, bool]]:
        line = f"{rng.choice(('&copy;', '(c)', 'Copyright'))} {rng.randint(1995, 2030)} {text(1, 5)}"
        return box(rng.choice(PLAIN_BOXES), [(line, False)])

    def group() -> list[tuple[str, bool]]:
        """A list, table or figure of the article."""
        kind, n = rng.choice(("ul", "ol", "table", "figure", "dl")), rng.randint(1, 6)
        if kind == "figure":
            return box("figure", [(f'<img src="x.png" alt="x"><figcaption>{text(2, 20)}</figcaption>', True)])
        if kind == "table":
            return box("table", [(f"<tr><td>{text(1, 6)}</td><td>{text(1, 6)}</td></tr>", True) for _ in range(n)])
        tag = "dd" if kind == "dl" else "li"
        return box(kind, [(f"<{tag}>{text(1, 15)}</{tag}>", True) for _ in range(n)])

    def part() -> tuple[str, bool]:
        tag = rng.choice(("p",) * 9 + ("h2", "h3", "blockquote", "li", "pre", "div", "td"))
        style = rng.random()
        words_here = text(1, 12) if tag in ("h2", "h3") or rng.random() < 0.25 else text(10, 200)
        return (f"<p><b>{words_here}<br>" if style < 0.1 else f"<{tag}>{words_here}</{tag}>", True)

    parts = [[(f"<h1>{text(1, 12)}</h1>", True)]] * (rng.random() < 0.8) + [[part()] for _ in range(rng.randint(1, 14))]
    for chance, more in ((0.25, extra), (0.3, group), (0.15, group)):
        if rng.random() < chance:
            parts.insert(rng.randint(1, len(parts)), more())
    inside = [piece for pieces in parts for piece in pieces]
    before = [x for _ in range(rng.randint(0, 3)) for x in (menu() if rng.random() < 0.6 else extra())]
    after = [x for _ in range(rng.randint(0, 3)) for x in (menu() if rng.random() < 0.2 else extra())]
    if rng.random() < 0.25:
        after += rights()
    page = [*before, *box(rng.choice(ARTICLE_BOXES + ("article",) * 5), inside), *after]
    return box("body", box("div", page) if rng.random() < 0.3 else page)


def fit_labeller(words: list[str]) -> Labeller:
    """Train on made-up pages. Marked words tell which blocks came from main text."""
    rng, pages, labels = random.Random(5), [], []
    for _ in range(TRAINING_PAGES):
        pieces = drawn_page(rng, words)
        marked = "".join(re.sub(r">([^<]+)", ">\x01\\1", p) if main else p for p, main in pieces)
        blocks = list(text_blocks("<html>" + marked + "</html>"))
        pages.append(page_matrix([(path, text.replace("\x01", ""), linked) for path, text, linked in blocks]))
        labels.append(np.array(["\x01" in text for _, text, _ in blocks], np.float32))
    model = Labeller()
    model.fit(pages, labels)
    return model


def _lent_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Up to ``LENT`` words of each page, evenly spread over its text."""
    for batch in batches:
        words = []
        for page in batch.column("html").to_pylist():
            own = [w for _, text, _ in text_blocks(page) for w in text.split() if w.isalpha() and len(w) < 40]
            words.append(" ".join(own[:: -(-len(own) // LENT) or 1]))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), pa.array(words, pa.string())], ["page_id", "words"])


def extract_main_text(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page; null html is an empty page with empty text.

    A repeated row gets its own result. Other columns are ignored. No page is shuffled.
    """
    # ``SAMPLE`` ids, then that many short lists of words.
    chosen = (pages.where("html IS NOT NULL AND page_id IS NOT NULL").select("page_id").distinct()
              .orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE))
    lent = (pages.where("html IS NOT NULL").join(F.broadcast(chosen), "page_id", "left_semi").select("page_id", "html")
            .mapInArrow(_lent_words, "page_id long, words string").dropDuplicates(["page_id"]).orderBy("page_id").collect())
    words = [w for r in lent for w in r["words"].split()]
    shared = spark.sparkContext.broadcast(fit_labeller(words or ["text"]))  # about 20,000 weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = shared.value.main_text([h or "" for h in batch.column("html").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(spark, read_table(spark, folder, "pages"))
