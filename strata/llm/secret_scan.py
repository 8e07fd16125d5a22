"""Credentials in text: fixed patterns, and a character network for the rest.

Three patterns find assignments of passwords and tokens, cloud access keys and
long hexadecimal strings; what they find is always reported.  Other strings
that might be credentials are judged by a small convolutional network over
their characters and surrounding text, and reported when they score above a
threshold that keeps a required share of known credentials.
"""

from __future__ import annotations

import random
import re
import string
import threading
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import read_table

KINDS = ("assign", "access", "hex", "network")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Characters of unbroken strings, each of which may be or hold a credential, and the shortest one judged.
UNBROKEN = string.ascii_letters + string.digits + "+/_=-"
LEAST = 6

#: Characters of context before a window, of the window, and after it.
BEFORE, INSIDE, AFTER = 24, 40, 8
WIDTH = BEFORE + INSIDE + AFTER
#: Longer strings are judged in windows that start this far apart.
STEP = INSIDE // 2
#: What the network sees: 26 letters without case, then these, then all others.
ALPHABET = string.ascii_lowercase + string.digits + " \n=:\"'_-/+.,@<>(){}[]"
#: Extra inputs: upper case, digit; whether a character is inside the window comes on top.
CHANNELS = len(ALPHABET) + 3
FILTERS, SPAN = 24, 5
#: Share of known credentials that the threshold must keep.
RECALL = 0.95
#: Characters read at once: 2 MB of network outputs.
BLOCK = 4096


def base_spans(text: str, strings: Iterable[tuple[int, int]]) -> list[tuple[int, int, str]]:
    """What the patterns find, as (start, end, kind) in characters.

    ``strings`` are the spans of the text that may hold hexadecimal strings.
    """
    spans = []
    lower = text.lower()
    if any(word in lower for word in KEYWORDS):
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(*m.span(), "hex") for start, end in strings for m in HEX.finditer(text, start, end)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _features() -> np.ndarray:
    """Inputs per ASCII character, one-hot; the last row stands for all other characters."""
    out = np.zeros((128, CHANNELS), np.float32)
    for code in range(128):
        at = ALPHABET.find(chr(code).lower())
        out[code, at if at >= 0 else len(ALPHABET)] = 1
    out[65:91, -2] = out[48:58, -1] = 1
    return out


FEATURES = _features()
IS_UNBROKEN = np.isin(np.arange(128), [ord(c) for c in UNBROKEN])


def characters(text: str) -> np.ndarray:
    """ASCII codes of a text, 127 for all other characters."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 127).astype(np.uint8)


def _runs(marked: np.ndarray, least: int) -> np.ndarray:
    """Start and end of each run of at least ``least`` marked places."""
    edged = np.zeros(len(marked) + 2, bool)
    edged[1:-1] = marked
    runs = np.flatnonzero(edged[1:] != edged[:-1]).reshape(-1, 2)
    return runs[runs[:, 1] - runs[:, 0] >= least]


def windows(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows that cover each span, and where those of each span begin."""
    spare = np.maximum(spans[:, 1] - spans[:, 0] - INSIDE, 0)
    counts = 1 + -(-spare // STEP)
    first = np.cumsum(counts) - counts
    nth = np.arange(counts.sum()) - np.repeat(first, counts)
    start = np.repeat(spans[:, 0], counts) + np.minimum(nth * STEP, np.repeat(spare, counts))
    return np.stack([start, np.minimum(start + INSIDE, np.repeat(spans[:, 1], counts))], axis=1), first


def _padded(chars: np.ndarray) -> np.ndarray:
    """The characters with room for the context of windows at both ends."""
    out = np.full(BEFORE + len(chars) + WIDTH, ord(" "), np.uint8)
    out[BEFORE : BEFORE + len(chars)] = chars
    return out


class _Room(threading.local):
    """Memory for the outputs of one block, used again for each."""

    def __init__(self) -> None:
        self.floats = np.empty(7 * (BLOCK + BEFORE + WIDTH) * FILTERS, np.float32)


ROOM = _Room()


@dataclass
class SecretNetwork:
    """Convolution, rectifier, maximum over positions, logistic output.

    ``kernel`` has the weights of the characters, ``inner`` those of being
    inside the window, for each of ``SPAN`` neighbouring characters.
    """

    kernel: np.ndarray
    inner: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    def hidden(self, chars: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each filter answers most in each row of ``WIDTH`` characters, and how much."""
        n = WIDTH - SPAN + 1
        tables = FEATURES @ self.kernel
        maps = sum(tables[k][chars[:, k : k + n]] for k in range(SPAN)) + _insides(lengths) @ self.inner + self.bias
        maps[np.arange(n) > lengths[:, None] + BEFORE + AFTER - SPAN] = -np.inf
        at = maps.argmax(axis=1)
        return at, np.maximum(np.take_along_axis(maps, at[:, None], axis=1)[:, 0], 0)

    @cached_property
    def tables(self) -> np.ndarray:
        """What each filter answers to each character at each of its places."""
        return FEATURES @ self.kernel

    def raw(self, chars: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Outputs for sorted windows of a text's characters.

        The same as :meth:`hidden`, but the convolution runs once over the
        text, and maxima over 2, 4, 8, 16 and 32 places serve all windows.
        """
        chars, out, i = _padded(chars), np.empty((len(found), FILTERS), np.float32), 0
        before = np.cumsum(self.inner[::-1], axis=0)  # by how many of a filter's last places are inside
        after = np.cumsum(self.inner, axis=0)
        while i < len(found):
            low = found[i, 0]
            j = max(i + 1, int(np.searchsorted(found[:, 1], low + BLOCK)))
            part = chars[low : found[j - 1, 1] + BEFORE + WIDTH].astype(np.intp)
            n = len(part) - SPAN + 1
            *_, more = levels = ROOM.floats[: 7 * n * FILTERS].reshape(7, n, FILTERS)
            self.tables[0].take(part[:n], axis=0, out=levels[0], mode="clip")
            for k in range(1, SPAN):
                levels[0] += self.tables[k].take(part[k : k + n], axis=0, out=more, mode="clip")
            for k in range(1, 6):
                half = 1 << (k - 1)
                np.maximum(levels[k - 1, :-half], levels[k - 1, half:], out=levels[k, :-half])
                levels[k, -half:] = levels[k - 1, -half:]
            start, end = (found[i:j] - low + BEFORE).T
            level = np.frexp(end - start - SPAN + 1)[1] - 1
            flat = levels.reshape(-1, FILTERS)
            top = np.maximum(flat.take(level * n + start, axis=0), flat.take(level * n + end - SPAN + 1 - (1 << level), axis=0))
            top += after[-1]
            for place in (4 * n + start - BEFORE, 4 * n + start - SPAN + 1 - 16, 2 * n + end):  # before and after the window
                np.maximum(top, flat.take(place, axis=0), out=top)
            for k in range(1, SPAN):  # across its edges
                np.maximum(top, flat.take(start - SPAN + k, axis=0) + before[k - 1], out=top)
                np.maximum(top, flat.take(end - k, axis=0) + after[k - 1], out=top)
            out[i:j] = top
            i = j
        return np.maximum(out + self.bias, 0) @ self.weights + self.offset

    def scores(self, chars: np.ndarray, spans: np.ndarray) -> np.ndarray:
        """Calibrated probabilities that spans of a text hold credentials: those of their highest windows."""
        if not len(spans):
            return np.empty(0)
        found, first = windows(spans)
        return _logistic(self.slope * np.maximum.reduceat(self.raw(chars, found), first) + self.shift)


def _insides(lengths: np.ndarray) -> np.ndarray:
    """For each place of a filter on each row, which of its characters are inside the window."""
    at = np.arange(WIDTH - SPAN + 1)[:, None] + np.arange(SPAN) - BEFORE
    return ((at >= 0) & (at < lengths[:, None, None])).astype(np.float32)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def _labelled(finding: tuple[str, int, int, bool]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters, window lengths and truth of all windows of a finding's text.

    Strings outside the finding are no credentials.  Windows that hold only a
    smaller part of a credential are left out.
    """
    text, start, end, real = finding
    chars = characters(text)
    found, _ = windows(_runs(IS_UNBROKEN[chars], LEAST))
    shared = np.minimum(found[:, 1], end) - np.maximum(found[:, 0], start)
    truth = real & (shared >= min(end - start, INSIDE) * 0.7)
    found, truth = found[truth | (shared <= 0) | (not real)], truth[truth | (shared <= 0) | (not real)]
    return _padded(chars)[found[:, :1] + np.arange(WIDTH)], found[:, 1] - found[:, 0], truth


def train(findings: list[tuple[str, int, int, bool]], epochs: int = 12, rate: float = 0.01) -> SecretNetwork:
    """Train on labelled findings: (text, start, end, is a credential).

    Four fifths of them fit the network (Adam, small batches).  The rest
    calibrates its output and sets the threshold, the highest one that keeps
    ``RECALL`` of the credentials there.
    """
    rng = np.random.default_rng(11)
    rows = [_labelled(findings[i]) for i in rng.permutation(len(findings))]
    chars, lengths, truth = (np.concatenate(part) for part in zip(*rows, strict=True))
    of = np.repeat(np.arange(len(rows)), [len(r[1]) for r in rows])
    cut = int(np.searchsorted(of, len(rows) * 4 // 5))
    scale = (2 / (SPAN * 3)) ** 0.5
    net = SecretNetwork(
        rng.normal(0, scale, (SPAN, CHANNELS, FILTERS)).astype(np.float32),
        rng.normal(0, scale, (SPAN, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        rng.normal(0, 0.3, FILTERS).astype(np.float32),
        0.0,
    )
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (net.kernel, net.inner, net.bias, net.weights, np.zeros(1))]
    step = 0
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(cut), max(1, cut // 64)):
            step += 1
            at, top = net.hidden(chars[part], lengths[part])
            error = (_logistic(top @ net.weights + net.offset) - truth[part]) / len(part)
            back = (error[:, None] * net.weights * (top > 0)).astype(np.float32)
            row = np.arange(len(part))[:, None]
            seen = [FEATURES[chars[part][row, at + k]] for k in range(SPAN)]
            slopes = [
                np.stack([np.matmul(s.transpose(1, 2, 0), back.T[:, :, None])[:, :, 0].T for s in seen]),
                np.einsum("nfk,nf->kf", _insides(lengths[part])[row, at], back),
                back.sum(axis=0),
                top.T @ error,
                np.array([error.sum()]),
            ]
            moves = []
            for slope, (mean, square) in zip(slopes, state, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                moves.append(rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8))
            net.kernel -= moves[0]
            net.inner -= moves[1]
            net.bias -= moves[2]
            net.weights -= moves[3]
            net.offset -= float(moves[4][0])
    raw, held = net.hidden(chars[cut:], lengths[cut:])[1] @ net.weights + net.offset, truth[cut:]
    for _ in range(300):  # logistic regression of the truth on the output
        gap = _logistic(net.slope * raw + net.shift) - held
        net.slope -= 0.05 * float((gap * raw).mean())
        net.shift -= 0.05 * float(gap.mean())
    best = pd.Series(_logistic(net.slope * raw + net.shift)[held]).groupby(of[cut:][held]).max()
    known = np.sort(best.to_numpy())
    net.threshold = float(known[int((1 - RECALL) * len(known))]) if len(known) else 1.0
    return net


def example_findings(count: int = 2400) -> list[tuple[str, int, int, bool]]:
    """Labelled findings in the public formats of common credentials, and look-alikes.

    All values are random and made up for training; none was ever valid.
    """
    rng = random.Random(5)
    alnum = string.ascii_letters + string.digits

    def some(chars: str, low: int, high: int | None = None) -> str:
        return "".join(rng.choices(chars, k=rng.randint(low, high or low)))

    def word() -> str:
        if rng.random() < 0.3:
            return some(string.ascii_lowercase, 2, 9)
        return "".join(rng.choice(("", *"bcdfghklmnprstvw", "st", "tr", "ch", "th")) + rng.choice("aeiou") + rng.choice(("", "", *"nrstl")) for _ in range(rng.randint(1, 5)))

    def prose(low: int, high: int) -> str:
        return " ".join(rng.choice((w, w, w, w, w, w.capitalize(), w + ",", w.upper())) for w in (word() for _ in range(rng.randint(low, high))))

    def chosen() -> str:
        """A password as people choose them, with or without digits."""
        base = (word() + word() + word())[: rng.randint(6, 14)].ljust(6, "x")
        spelled = "".join(rng.choice((c, c.upper(), {"a": "4", "e": "3", "i": "1", "o": "0"}.get(c, c))) for c in base)
        return rng.choice((base, base.capitalize() + some(string.digits, 1, 4), spelled, some(alnum, 8, 16), some(string.ascii_letters, 8, 16)))

    def host() -> str:
        return rng.choice(("", "www.", "db.")) + word() + rng.choice((".com", ".org", ".net", "", ":5432", ":8080"))

    def path(low: int, high: int) -> str:
        return "/".join(rng.choice(("", "", word() + rng.choice("-_"))) + word() for _ in range(rng.randint(low, high)))

    secrets = (
        lambda: "ghp_" + some(alnum, 36),
        lambda: "xoxb-" + some(string.digits, 11) + "-" + some(alnum, 24),
        lambda: "AIza" + some(alnum + "_-", 35),
        lambda: "sk_live_" + some(alnum, 24),
        lambda: "eyJ" + some(alnum + "_-", 30, 60),
        lambda: some(alnum + "+/", 39) + "=",
        lambda: some(alnum, 20, 44),
        lambda: some(string.ascii_letters, 20, 44),
    )
    others = (
        lambda: "-".join(word() for _ in range(rng.randint(2, 4))) + "-" + some(string.digits, 1, 8),
        lambda: "/".join(word() for _ in range(rng.randint(3, 5))) + "/" + some(string.digits, 1, 6),
        lambda: "_".join(word() for _ in range(rng.randint(2, 4))) + "_v" + some(string.digits, 1, 3),
        lambda: word() + word() + word() + some(string.digits, 1, 4),
        lambda: some(string.digits, 4) + "-" + some(string.digits, 2) + "-" + some(string.digits, 2) + "T" + some(string.digits, 6, 12),
        lambda: "-".join(some("0123456789abcdef", n) for n in (8, 4, 4, 4, 12)),
        lambda: some(string.digits, 10, 18) + rng.choice(("px", "ms", "kg", "EUR")),
        lambda: (word() + word() + word()).upper() + some(string.digits, 1, 4),
        lambda: word() + "".join(word().capitalize() for _ in range(rng.randint(1, 4))),
        lambda: "https://" + host() + "/" + path(1, 14),
        lambda: "https://" + host() + rng.choice(("/", "/watch?v=", "/?id=", "/p/", "/s/")) + some(alnum + "_-", 6, 12),
        lambda: rng.choice(("", "mailto:", "ssh://")) + word() + "@" + host(),
        lambda: some(string.digits, 3) + "-" + some(string.digits, 4),
        lambda: some(string.digits, 6, 19),
        lambda: rng.choice("-=_+/") * rng.randint(6, 60),
    )
    leads = ("", "key ", "auth: ", "Authorization: Bearer ", "credentials = ", "use ", "login with ", 'value="')
    plain = ("", "", "see ", "file ", "id ", "page ", "at ", "version ", 'href="', "the ", "key ", "use ", "login with ", 'value="')
    found = []
    for i in range(count):
        real = i % 2 == 0
        lead = prose(0, 8) + " " + rng.choice(leads if real and rng.random() < 0.6 else plain)
        after = rng.choice(("", " ", ". ", '" ', "\n"))
        if real and i % 10 == 0:
            value = chosen()
            lead += rng.choice(("postgres", "mysql", "https", "ftp", "redis", "amqp", "mongodb")) + "://" + word() + ":"
            after = "@" + host() + rng.choice(("", "/" + word())) + " "
        else:
            value = rng.choice(secrets if real else others)()
            if real and i % 10 == 2:
                lead += "https://" + host() + "/" + path(1, 12) + "/"
        found.append((lead + value + after + prose(0, 5), len(lead), len(lead) + len(value), real))
    return found


@lru_cache(maxsize=1)
def default_network() -> SecretNetwork:
    """The network trained on :func:`example_findings`, once per process."""
    return train(example_findings())


def find_secrets(text: str | None, network: SecretNetwork) -> list[tuple[int, int, str]]:
    """All credentials in ``text``: the patterns' spans and the network's others.

    The network judges every unbroken string, or what the patterns leave of it,
    wherever it stands and however long it is.  NULL and empty texts have none.
    """
    if not text:
        return []
    chars = characters(text)
    unbroken = IS_UNBROKEN[chars]
    rest = _runs(unbroken, LEAST)
    spans = base_spans(text, rest[rest[:, 1] - rest[:, 0] >= 24].tolist())
    if spans:
        for start, end, _ in spans:
            unbroken[start:end] = False
        rest = _runs(unbroken, LEAST)
    rest = rest[network.scores(chars, rest) >= network.threshold]
    return sorted(spans + [(s, e, "network") for s, e in rest.tolist()], key=lambda s: (s[0], KINDS.index(s[2])))


def secrets_column(text: Column, network: SecretNetwork | None = None) -> Column:
    """Credentials of a text column: ``kind, start, stop`` in characters, stop exclusive."""
    network = network or default_network()

    @F.pandas_udf("array<struct<kind:string,start:int,stop:int>>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": s, "stop": e} for s, e, k in find_secrets(t, network)] for t in texts], dtype=object)

    return found(text)


def masked_column(text: Column, mask: str = "[secret]", network: SecretNetwork | None = None) -> Column:
    """The text with every credential replaced by ``mask``; NULL stays NULL."""
    network = network or default_network()

    def masked(value: str | None) -> str | None:
        parts, at = [], 0
        for start, end, _ in find_secrets(value, network):
            if start >= at:
                parts += [value[at:start], mask]
            at = max(at, end)
        return "".join([*parts, value[at:]]) if parts else value

    @F.pandas_udf("string")
    def without(texts: pd.Series) -> pd.Series:
        return pd.Series([masked(t) for t in texts], dtype=object)

    return without(text)


def secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in all ``documents``: counts per pattern and all spans as text.

    ``base_sha256`` is the digest of the patterns' spans alone, written like
    ``spans`` as ``kind:start:stop``, joined by commas.
    """
    found = read_table(spark, folder, "documents").select("doc_id", secrets_column(F.col("text")).alias("found"))

    def of(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def shown(spans) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")

    base = shown(F.filter("found", lambda s: s.kind != "network"))
    return found.select("doc_id", of("assign"), of("access"), of("hex"), F.sha2(base, 256).alias("base_sha256"), shown("found").alias("spans"))
