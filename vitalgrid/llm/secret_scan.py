"""Secrets in texts: fixed patterns, and a small character network for what they miss.

A candidate is a run of 16 or more letters, digits and key punctuation that
mixes letters with digits.  The network reads the candidate with its
surroundings: convolutions over characters, the strongest response of each
filter, and a logistic output.  It learns from labelled findings: candidates
that a pattern covers against others that do not look random.  Its scores are calibrated on
findings it has not seen, and the threshold is the highest that still finds
the wanted share of them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalgrid.llm.tables import stored
from vitalgrid.llm.words import slices

KINDS = ["assign", "access", "hex", "model"]
_RUN = re.compile(r"[A-Za-z0-9+/_=.-]{16,}")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_MIXED = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])")
_KEYS = ("passw", "secret", "token", "api")

AROUND, INSIDE = 16, 48    # characters read beside and inside a candidate; longer ones are read in steps
WIDTH, FILTERS = 5, 24
SAMPLE = 20_000            # labelled findings that the network learns from, at most
EPOCHS = 12
RECALL = 0.95
REPLACEMENT = "[SECRET]"

_ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=.-:\"'@ \n"
_CODES = {c: i + 2 for i, c in enumerate(_ALPHABET)}   # 0: nothing there, 1: any other character
CODES = len(_ALPHABET) + 2


@dataclass
class Network:
    """Weights of the character network, its calibration and threshold."""
    filters: np.ndarray
    filter_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Response of every filter at every place of the windows."""
        size = windows.shape[1] - WIDTH + 1
        return sum(self.filters[k][windows[:, k:k + size]] for k in range(WIDTH)) + self.filter_bias

    def logits(self, windows: np.ndarray) -> np.ndarray:
        parts = [np.maximum(self.responses(windows[i:i + 512]).max(axis=1), 0) @ self.out + self.out_bias
                 for i in range(0, len(windows), 512)]
        return np.concatenate(parts) if parts else np.empty(0)

    def probability(self, windows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.logits(windows) + self.shift, -30, 30)))


def pattern_spans(text: str, runs: list[re.Match]) -> list[tuple[int, int, int, int]]:
    """Spans (start, kind, end, start of the secret itself) that the fixed patterns find."""
    found = []
    lowered = text.lower()
    if any(k in lowered for k in _KEYS):
        found += [(m.start(), 0, m.end(), m.start(2)) for m in _ASSIGN.finditer(text) if m.end() - m.start(2) >= 8]
    for run in runs:   # matches of both kinds lie inside runs
        for kind, pattern, least in ((1, _ACCESS, 16), (2, _HEX, 32)):
            if kind == 2 or "AKIA" in run[0]:
                found += [(run.start() + m.start(), kind, run.start() + m.end(), run.start() + m.start())
                          for m in pattern.finditer(run[0]) if m.end() - m.start() >= least]
    return sorted(found)


def _windows(text: str, start: int, end: int) -> list[bytes]:
    """The candidate with its surroundings as character codes, in steps of INSIDE characters."""
    out = []
    for at in range(start, end, INSIDE):
        piece = text[max(0, at - AROUND):at + INSIDE + AROUND]
        codes = bytes([0] * max(0, AROUND - at)) + bytes(_CODES.get(c, 1) for c in piece)
        out.append(codes.ljust(INSIDE + 2 * AROUND, b"\0"))
    return out


def _array(windows: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(windows), np.uint8).reshape(-1, INSIDE + 2 * AROUND)


def fit(windows: np.ndarray, labels: np.ndarray, held: np.ndarray | None = None, seed: int = 7) -> Network | None:
    """Train on findings that are not ``held`` out (by default a quarter is), calibrate and set the threshold; None unless there are findings of both labels."""
    if len(np.unique(labels)) < 2:
        return None
    draw = np.random.default_rng(seed)
    order = draw.permutation(len(labels))
    test = order[::4] if held is None else np.flatnonzero(held)
    own = np.setdiff1d(order, test)
    if min(len(np.unique(labels[part])) for part in (test, own)) < 2:
        test = own = order   # too few to set any aside
    x, y = windows[own], labels[own].astype(float)
    # Each finding also comes without surroundings, so the secret itself has to convince.
    bare = x.copy()
    bare[:, :AROUND] = bare[:, -AROUND:] = 0
    x, y = np.concatenate([x, bare]), np.concatenate([y, y])
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    net = Network(draw.normal(0, 0.1, (WIDTH, CODES, FILTERS)), np.zeros(FILTERS), draw.normal(0, 0.3, FILTERS), 0.0)
    state = [np.zeros_like(p, dtype=float) for p in (net.filters, net.filter_bias, net.out, np.zeros(1))]
    for _ in range(EPOCHS):
        for rows in np.array_split(draw.permutation(len(y)), max(1, len(y) // 64)):
            response = net.responses(x[rows])
            place = response.argmax(axis=1)
            top = np.take_along_axis(response, place[:, None], 1)[:, 0]
            p = 1 / (1 + np.exp(-np.clip(np.maximum(top, 0) @ net.out + net.out_bias, -30, 30)))
            error = (p - y[rows]) * weight[rows] / len(rows)
            back = error[:, None] * net.out * (top > 0)
            grads = [np.zeros_like(net.filters), back.sum(axis=0), np.maximum(top, 0).T @ error, np.array([error.sum()])]
            for k in range(WIDTH):
                np.add.at(grads[0][k], (x[rows][np.arange(len(rows))[:, None], place + k], np.arange(FILTERS)), back)
            steps = []
            for s, g in zip(state, grads):   # steps shrink where gradients were large
                s += g * g
                steps.append(0.05 * g / (np.sqrt(s) + 1e-8))
            net.filters -= steps[0]
            net.filter_bias -= steps[1]
            net.out -= steps[2]
            net.out_bias -= float(steps[3][0])
    _calibrate(net, windows[test], labels[test])
    return net


def _calibrate(net: Network, windows: np.ndarray, labels: np.ndarray) -> None:
    """Fit a logistic curve to unseen findings and take the highest threshold with enough recall."""
    logit = np.clip(net.logits(windows), -30, 30)
    slope, shift = 1.0, 0.0
    for _ in range(500):
        error = 1 / (1 + np.exp(-np.clip(slope * logit + shift, -30, 30))) - labels
        slope = max(slope - 0.05 * float((error * logit).mean()), 0.01)
        shift -= 0.05 * float(error.mean())
    net.slope, net.shift = slope, shift
    secrets = net.probability(windows[labels == 1])
    if len(secrets):
        net.threshold = float(np.quantile(secrets, 1 - RECALL, method="lower"))


def looks_random(candidate: str) -> bool:
    """Whether 16 or more letters and digits in a row have high entropy and keep changing between kinds of characters."""
    for part in re.findall(r"[A-Za-z0-9]{16,}", candidate):
        share = np.unique(list(part), return_counts=True)[1] / len(part)
        kinds = [(c.isdigit(), c.isupper()) for c in part]
        changes = sum(a != b for a, b in zip(kinds, kinds[1:])) / (len(part) - 1)
        if -(share * np.log2(share)).sum() >= 3 and changes >= 0.3:
            return True
    return False


def findings(text: str) -> list[tuple[bytes, int]]:
    """Candidates of a text as windows, with label 1 where a pattern covers them.

    Others that look random may be keys of a format without a pattern; they are no examples of harmless text.
    """
    found, runs = [], list(_RUN.finditer(text))
    known = pattern_spans(text, runs)
    for m in runs:
        if _MIXED.match(m[0]):
            covered = any(a < m.end() and m.start() < b for a, _, b, _ in known)
            if covered or not looks_random(m[0]):
                found.append((_windows(text, *m.span())[0], int(covered)))
    return found


def train(docs: DataFrame, text_col: str = "text") -> Network | None:
    """Learn from the findings in all documents, at most SAMPLE / 2 different ones of each label."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [f for text in part.column("text").to_pylist() for f in findings(text)]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.binary()),
                                              pa.array([label for _, label in found], pa.int32())], ["window", "label"])

    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"))
    held = F.pmod(F.xxhash64("window", F.lit(1)), F.lit(4)) == 0
    found = stored(texts.mapInArrow(run, "window binary, label int").withColumn("held", held), "secrets")
    rows = []
    for label in (0, 1):   # drawn by hash for each label, so rare secrets are not lost among the others
        rows += (found.where(F.col("label") == label).distinct()
                 .orderBy(F.xxhash64("window"), "window").limit(SAMPLE // 2).collect())
    net = fit(_array([r["window"] for r in rows]), np.array([r["label"] for r in rows], int),
              np.array([r["held"] for r in rows], bool))
    if net is None:
        return None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows = _array(batch.column("window").to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(net.probability(windows), pa.float64())], ["score"])

    # The threshold holds for all secrets that the network has not learned from, not only the drawn ones.
    scores = found.where("held AND label = 1").select("window").mapInArrow(score, "score double")
    lowest = scores.agg(F.percentile_approx("score", 1 - RECALL - 1e-4, 10_000)).first()[0]
    if lowest is not None:
        net.threshold = lowest * (1 - 1e-9)   # sums may round differently in other batches
    return net


def _scan(texts: list[str | None], net: Network | None) -> list[list[tuple[int, int, int, int]]]:
    """All spans of each text, by start and kind."""
    spans, windows, owner = [], [], []
    for i, text in enumerate(texts):
        text = text or ""
        runs = list(_RUN.finditer(text))
        known = pattern_spans(text, runs)
        spans.append(known)
        for m in runs if net else ():
            if _MIXED.match(m[0]) and not any(a < m.end() and m.start() < b for a, _, b, _ in known):
                own = _windows(text, *m.span())
                windows += own
                owner += [(i, *m.span())] * len(own)
    if windows:
        sure = net.probability(_array(windows)) >= net.threshold
        for i, start, end in {o for o, yes in zip(owner, sure) if yes}:
            spans[i] = sorted([*spans[i], (start, 3, end, start)])
    return spans


def _joined(spans: list[tuple[int, int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, _ in spans)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find secrets in every whole text.

    Returns ``id_col``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256``
    (digest of the patterns' spans) and ``spans``, all spans as
    kind:start:end in characters; ``model`` spans come from the network.  A
    null text counts as empty.  An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, text_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            spans = _scan(part.column("text").to_pylist(), shared.value)
            base = [[s for s in x if s[1] < 3] for x in spans]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *[pa.array([sum(s[1] == k for s in x) for x in base], pa.int64()) for k in range(3)],
                 pa.array([hashlib.sha256(_joined(x).encode()).hexdigest() for x in base], pa.string()),
                 pa.array([_joined(x) for x in spans], pa.string())],
                ["id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
                           ).withColumnRenamed("id", id_col)


def _without(text: str | None, spans: list[tuple[int, int, int, int]]) -> str | None:
    if not spans:
        return text
    out, at = [], 0
    for begin, end in sorted((s[3], s[2]) for s in spans):
        if begin >= at:
            out += [text[at:begin], REPLACEMENT]
        at = max(at, end)
    return "".join(out) + text[at:]


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace every secret in the texts by ``[SECRET]``; rows and other columns stay as they are.

    Null and empty texts stay what they are, and so does an empty table.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, text_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_col):
            at = part.schema.get_field_index(text_col)
            texts = part.column(at).to_pylist()
            clean = [_without(t, s) for t, s in zip(texts, _scan(texts, shared.value))]
            yield part.set_column(at, part.schema.field(at), pa.array(clean, part.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)
