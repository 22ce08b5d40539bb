"""Main text of web pages, picked out by a recurrent block labeller.

A page is read as a sequence of blocks, runs of text between tags that break a
line. Each block becomes a vector of the tags around it with their classes, its
hashed words and its length. A bidirectional LSTM reads the whole sequence, so
that what comes before and after a block helps to tell an article from menus,
notices and comments. It is trained on made-up pages, in numpy.
"""

from __future__ import annotations

import html
import random
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cityvoice.llm.batches import Memory, map_columns

# Comments, elements whose content is no markup (to the end of the page when unclosed), declarations, and tags.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements with markup that is not shown as text. Without an end tag they hide nothing.
UNSHOWN = frozenset("noscript template svg select".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr input link meta param source track".split())
# A new one of these ends an open one of the same kind.
REPEATED = frozenset("p li dt dd tr td th option".split())

PATH, WORDS = 512, 256
INPUTS = PATH + WORDS + 3
HIDDEN = 16


def _hidden_parts(tokens: list[re.Match]) -> dict[int, int]:
    """Start and end of each hidden element that is closed."""
    parts, opened = {}, {name: [] for name in UNSHOWN}
    for m in tokens:
        name = (m[3] or "").lower()
        if name not in UNSHOWN or name == "svg" and m[4].endswith("/"):
            continue
        if not m[2]:
            opened[name].append(m.start())
        elif opened[name]:
            parts[opened[name].pop()] = m.end()
    return parts


def page_blocks(page: str) -> list[tuple[tuple[str, ...], str, float]]:
    """(names of the tags around it, text, share of it in links) of each block with text, in page order."""
    blocks, stack, parts = [], [], []
    linked = total = 0
    in_link = False

    def close_block() -> None:
        nonlocal linked, total
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((tuple(n for _, names in stack for n in names), text, linked / max(total, 1)))
        parts.clear()
        linked = total = 0

    at = 0
    tokens = list(TOKEN.finditer(page))
    hidden = _hidden_parts(tokens)
    for m in tokens:
        if m.start() < at:
            continue
        if m.start() > at:
            parts.append(page[at : m.start()])
            total += m.start() - at
            linked += (m.start() - at) * in_link
        at = hidden.get(m.start(), m.end())
        name = (m[3] or "").lower()
        if not name or name in UNSHOWN:
            continue
        if name in INLINE:
            in_link = not m[2] if name == "a" else in_link
            if name == "br":
                parts.append(" ")
            continue
        close_block()
        if m[2]:
            opened = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if opened is not None:
                del stack[opened:]
        elif name not in VOID:
            if stack and name in REPEATED and stack[-1][0] == name or stack and stack[-1][0] == "p":
                stack.pop()
            names = [x.lower() for found in NAMES.findall(m[4]) for x in re.split(r"[\s_-]+", "".join(found)) if x]
            stack.append((name, (name, *("." + x for x in names))))
        in_link = False
    parts.append(page[at:])
    total += len(page) - at
    close_block()
    return blocks


# Each name has two places, so that an unknown name hardly ever passes as a known one.
_name_places = Memory(lambda name: [(code := zlib.crc32(name.encode())) % PATH, (code >> 16) % PATH])
_word_places = Memory(lambda word: zlib.crc32(word.encode()) % WORDS)


def block_vectors(blocks: list[tuple[tuple[str, ...], str, float]]) -> np.ndarray:
    out = np.zeros((len(blocks), INPUTS), np.float32)
    for row, (path, text, links) in zip(out, blocks):
        for name in path:
            row[_name_places[name]] = 1
        words = text.lower().split()
        row[PATH : PATH + WORDS] = np.bincount([*map(_word_places.__getitem__, words)], minlength=WORDS) / len(words)
        row[-3:] = np.log1p(len(text)) / 5, links, 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(inputs: np.ndarray, kernel: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
    """One direction over (pages, blocks, inputs). Padding leaves the state as it is."""
    pages, steps, _ = inputs.shape
    h, c = np.zeros((pages, HIDDEN), np.float32), np.zeros((pages, HIDDEN), np.float32)
    ahead = inputs @ kernel[:INPUTS]
    states, tape = np.zeros((pages, steps, HIDDEN), np.float32), []
    for t in range(steps):
        gates = ahead[:, t] + h @ kernel[INPUTS:]
        i, f, o = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
        g = np.tanh(gates[:, 3 * HIDDEN :])
        keep = mask[:, t, None]
        new = f * c + i * g
        squashed = np.tanh(new)
        tape.append((h, c, i, f, o, g, squashed, keep))
        c = np.where(keep, new, c)
        h = np.where(keep, o * squashed, h)
        states[:, t] = h
    return states, tape


def _read_back(inputs: np.ndarray, kernel: np.ndarray, tape: list, error: np.ndarray) -> np.ndarray:
    """Gradient of the kernel, given that of the states."""
    gradient, of_gates = np.zeros_like(kernel), np.zeros((*error.shape[:2], 4 * HIDDEN), np.float32)
    dh, dc = np.zeros_like(error[:, 0]), np.zeros_like(error[:, 0])
    for t in range(len(tape) - 1, -1, -1):
        h, c, i, f, o, g, squashed, keep = tape[t]
        dh = dh + error[:, t]
        d_new = dc + dh * o * (1 - squashed**2)
        gates = np.concatenate((d_new * g * i * (1 - i), d_new * c * f * (1 - f), dh * squashed * o * (1 - o), d_new * i * (1 - g**2)), 1) * keep
        of_gates[:, t] = gates
        gradient[INPUTS:] += h.T @ gates
        dh = np.where(keep, gates @ kernel[INPUTS:].T, dh)
        dc = np.where(keep, d_new * f, dc)
    gradient[:INPUTS] = inputs.reshape(-1, INPUTS).T @ of_gates.reshape(-1, 4 * HIDDEN)
    return gradient


class BlockLabeller:
    """Two LSTMs, one from each end of the page, and a linear layer over both."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.weights = [draw.normal(0, 0.15, (INPUTS + HIDDEN, 4 * HIDDEN)).astype(np.float32) for _ in range(2)]
        self.weights.append(draw.normal(0, 0.15, 2 * HIDDEN + 1).astype(np.float32))

    @staticmethod
    def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        inputs = np.zeros((len(pages), max(map(len, pages)), INPUTS), np.float32)
        mask = np.zeros(inputs.shape[:2], bool)
        for i, page in enumerate(pages):
            inputs[i, : len(page)], mask[i, : len(page)] = page, True
        return inputs, mask

    def _forward(self, inputs: np.ndarray, mask: np.ndarray):
        ahead, tape = _read(inputs, self.weights[0], mask)
        behind, back_tape = _read(inputs[:, ::-1], self.weights[1], mask[:, ::-1])
        both = np.concatenate((ahead, behind[:, ::-1], np.ones((*mask.shape, 1), np.float32)), 2)
        return _sigmoid(both @ self.weights[2]), both, tape, back_tape

    def label(self, pages: list[np.ndarray], cells: int = 8_000) -> list[np.ndarray]:
        """For each page, which blocks belong to the main text; pages of like length are read together."""
        out = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if len(p)), key=lambda i: len(pages[i]))
        while order:
            group = order[-max(1, cells // len(pages[order[-1]])) :]
            del order[-len(group) :]
            chance = self._forward(*self._padded([pages[i] for i in group]))[0]
            for i, row in zip(group, chance):
                out[i] = row[: len(pages[i])] > 0.5
        return out

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 8, rate: float = 0.01, seed: int = 0) -> None:
        """Adam on the cross entropy of the blocks' labels, with a rate that falls to nothing."""
        draw, step, steps = np.random.default_rng(seed), 0, epochs * max(1, len(pages) // 32)
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for _ in range(epochs):
            by_length = sorted(draw.permutation(len(pages)), key=lambda i: len(pages[i]))
            groups = np.array_split(by_length, max(1, len(pages) // 32))
            for group in (groups[i] for i in draw.permutation(len(groups))):
                inputs, mask = self._padded([pages[i] for i in group])
                inputs *= draw.random(inputs.shape, np.float32) > 0.15  # so that no single name or word decides
                truth = np.zeros(mask.shape, np.float32)
                for row, i in zip(truth, group):
                    row[: len(labels[i])] = labels[i]
                chance, both, tape, back_tape = self._forward(inputs, mask)
                error = ((chance - truth) * mask / mask.sum())[..., None]
                states = error * self.weights[2][:-1]
                gradients = [
                    _read_back(inputs, self.weights[0], tape, states[..., :HIDDEN]),
                    _read_back(inputs[:, ::-1], self.weights[1], back_tape, states[:, ::-1, HIDDEN:]),
                    (both * error).sum((0, 1)),
                ]
                step += 1
                for w, g, m, v in zip(self.weights, gradients, first, second):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


# What surrounds an article on made-up training pages: usual tags, class names and wording of each kind.
AROUND = {
    "menu": ("nav ul div", "nav navbar navigation menu topnav links breadcrumb breadcrumbs pager pagination toc tabs", "home about us contact login register search news products services blog help shop account cart next previous categories skip to content"),
    "header": ("header div", "header masthead logo brand branding top topbar tagline", "welcome to your daily news magazine official site since online edition"),
    "notice": ("div section aside", "cookie cookies consent gdpr notice alert banner popup modal overlay paywall toast", "we use cookies to improve your experience accept all reject settings privacy policy by continuing you agree to our terms on this site"),
    "advert": ("div aside section", "ad ads advert advertisement sponsored sponsor promo promotion commercial partner banner", "buy now sale off today only free shipping order save deal offer limited discount shop sponsored advertisement best price click here"),
    "comments": ("div section ol", "comments comment commentlist replies reply disqus thread discussion respond responses feedback reader talkback", "reply says wrote ago minutes hours days likes report comment comments thanks great post i agree with you posted by guest user"),
    "form": ("form div", "form newsletter subscribe signup search login field", "subscribe to our newsletter your email address name sign up submit send enter password get updates in your inbox"),
    "sidebar": ("aside div section", "sidebar aside widget related recommended popular trending latest more teaser share social follow tags", "related articles popular posts read more most read trending latest news follow us share on tags you may also like"),
    "footer": ("footer div", "footer bottom copyright colophon legal imprint", "all rights reserved copyright \u00a9 privacy policy terms of use contact imprint sitemap powered by"),
}
# Common words of articles, which also occur around them.
COMMON = "the of and to in a is that was for it with as his on be at by i this had not are but from or have an they which one you were her all she there would their we him been has when who will more no if out so then than after before two three many most only some how where what did do could every over through up down into because while until last first again still never often both each other another own very well good new old long little year day time way people made make take came went found gave".split()
# In these parts, {n} is replaced by about n words.
AROUND_PARTS = ("<p>{9}</p>", "<p>{25}</p>", "<div>{6}</div>", "<h3>{2}</h3>", "<ul><li><a>{1}</a></li><li><a>{2}</a></li><li><a>{2}</a></li></ul>", "<a>{2}</a>", "<a>{1}</a> <a>{1}</a>", "<div><p>{15}</p></div>", "<span>{4}</span>", "<div><b>{2}</b><p>{20}</p></div>", "<button>{1}</button>", "<label>{2}</label><input>")
INSIDE = ("<h2>{4}</h2>", "<p>{40}</p>", "<p>{15}</p>", "<p>{3}</p>", "<p>{1}</p>", "<p>{1}</p>", "<p><b>{30}<br><p>{25}</p>", "<ul><li>{6}</li><li>{9}</li></ul>", "<ol><li>{8}</li><li>{12}</li></ol>", "<blockquote>{14}</blockquote>", "<p>{8} <a>{2}</a> {9}</p>", "<pre>{12}</pre>", "<table><tr><td>{2}</td><td>{3}</td></tr></table>", "<div>{30}</div>", "{35}<br><br>{30}")
BODIES = ("<article>", "<article class='NAME'>", "<main>", "<main><article>", "<main><div class='NAME'>", "<div class='NAME'>", "<div id='NAME' role='main'>", "<div id='NAME'><div class='NAME'>", "<section class='NAME'>", "<td class='NAME'>", "")
CONTENT_NAMES = "content post entry article body story text main single page prose".split()
NEUTRAL_NAMES = "wrap wrapper container row col inner site block section box grid group module js layout left right outer".split()


def _around(draw: random.Random, kind: str, name) -> tuple[str, int, str]:
    """A made-up element that surrounds articles, its label and its wording. Its tag, its name or its wording tells the kind."""
    tags, names, wording = AROUND[kind]
    tag = draw.choice(tags.split())
    plain = tag in ("div", "section")
    named = draw.random() < (0.8 if plain else 0.4)
    called = draw.choice(names.split()) if named else name()
    if draw.random() < 0.3:
        called = f"{name()}-{called}"
    elif draw.random() < 0.3:
        called = f"{called}-{name()}"
    parts = draw.choices(AROUND_PARTS, k=draw.choice([1, 1, 2, 3, 6 if kind == "comments" else 4]))
    attribute = f" {draw.choice(['class', 'id'])}='{called}'" if plain or draw.random() < 0.5 else ""
    return f"<{tag}{attribute}>{''.join(parts)}</{tag}>", 0, "" if (named or not plain) and draw.random() < 0.3 else wording


def training_pages(count: int = 3000, seed: int = 0) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Made-up pages as vectors, and which of their blocks are main text."""
    draw = random.Random(seed)
    invented = ["".join(draw.choices("aeiounrstlmdk", k=draw.randint(2, 8))) for _ in range(3000)]
    stray = [word for *_, wording in AROUND.values() for word in wording.split()]

    def name() -> str:
        return draw.choice(NEUTRAL_NAMES if draw.random() < 0.5 else invented)

    def filled(part: str, wording: str = "") -> str:
        usual = wording.split()
        common = draw.choice((0, 0.3, 0.6))

        def text(m):
            size = max(1, int(int(m[1]) * draw.uniform(0.4, 2.2)))
            if usual and draw.random() < 0.8:
                start = draw.randrange(len(usual))
                words = [*(usual * 2)[start : start + size], *draw.choices(invented, k=max(0, size - len(usual)))]
            else:
                words = [draw.choice(COMMON if draw.random() < common else stray if draw.random() < 0.1 else invented) for _ in range(size)]
            return " ".join(words).capitalize()

        return re.sub(r"\{(\d+)\}", text, part)

    pages, labels = [], []
    for _ in range(count):

        def around(kinds: list[str], most: int) -> list[tuple[str, int, str]]:
            return [_around(draw, k, name) for k in draw.choices(kinds, k=draw.randrange(most))]

        body = re.sub("NAME", lambda _: draw.choice(CONTENT_NAMES) if draw.random() < 0.5 else name(), draw.choice(BODIES))
        ends = "".join(f"</{t}>" for t in reversed(re.findall(r"<(\w+)", body)))
        frame = f"<div class='{name()}'>" * (draw.random() < 0.4)
        inner = [kind for kind in AROUND if kind not in ("menu", "header", "footer")]
        parts = [("<html><head><title>{5}</title></head><body>", 0, ""), (frame, None, "")]
        parts += around([*AROUND][:-1], 5)
        parts += [(body, None, "")] + [("<h1>{6}</h1>", 1, "")] * bool(draw.random() < 0.8)
        for part in draw.choices(INSIDE, k=draw.randint(1, 11)):
            parts.append((part, 1, ""))
            if draw.random() < 0.06:
                parts += around(inner, 2)
        parts += [(ends, None, "")] + around(inner, 4)
        if draw.random() < 0.8:
            parts.append(_around(draw, "footer", name))
        # a mark before each text tells its label, and is taken out again
        page = "".join(filled(re.sub(r"\{", f"\x01{label}{{", part), wording) for part, label, wording in parts)
        blocks = page_blocks(page)
        labels.append(np.array(["\x011" in text for _, text, _ in blocks], np.float32))
        pages.append(block_vectors([(path, re.sub("\x01[01]", "", text), links) for path, text, links in blocks]))
    return pages, labels


def train(pages: int = 3000) -> BlockLabeller:
    """A labeller fitted to made-up pages."""
    labeller = BlockLabeller()
    labeller.fit(*training_pages(pages))
    return labeller


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Main text of every page of ``pages`` (page_id, url, html).

    Returns page_id, url and text: the blocks of the article in page order, one
    a line, character references decoded and white space within a block turned
    into single spaces. Null, empty and articleless pages give an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller)

    def function(part: pa.RecordBatch) -> list:
        blocks = [page_blocks(page or "") for page in part.column(2).to_pylist()]
        chosen = shared.value.label([block_vectors(b) for b in blocks])
        texts = ["\n".join(text for (_, text, _), keep in zip(b, marks) if keep) for b, marks in zip(blocks, chosen)]
        return [part.column(0), part.column(1), texts]

    return map_columns(pages.select("page_id", "url", "html"), function, "page_id long, url string, text string", 2)
