"""Secret scans: fixed patterns, and a small convolutional network for what they miss.

The patterns find assignments to telling names, access keys and long hexadecimal strings.
The network looks at every other string that could be a secret, with the characters around
it.  It learns from labelled findings: strings that the patterns caught, assigned values
without the name before them, and strings of plain words or numbers.  Strings that only look
like secrets have no label.  The surroundings are blanked in half of the findings so that the
form of a secret counts too.  Tasks learn from a share of the findings each, and after each pass
their networks are averaged, so all findings count.  Scores are calibrated on findings that the network
hasn't learnt from, and the threshold is the highest one that still recalls nearly all secrets there.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.tables import free_name, map_texts, read_table
from tallyspark.session import reliable_checkpoint

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
ACCESS = re.compile("AKIA[A-Z0-9]{14,}")
HEX = re.compile("[0-9a-f]{16,}")
CANDIDATE = re.compile("[A-Za-z0-9+/_=-]{16,}")

#: Where letters and digits meet or a capital follows a small letter; many such turns within
#: a few characters are the mark of random strings.
TURN, TURNS, NEAR = re.compile("(?<=[a-z])[A-Z]|(?<=[A-Za-z])[0-9]|(?<=[0-9])[A-Za-z]"), 4, 16

#: Kinds of spans, in the order of those that start at one place.
KINDS = ("assign", "access", "hex", "model")

#: Characters shown to the network: some before a candidate, then its own and what follows.
BEFORE, WINDOW = 24, 64

#: Characters between the views of a long candidate, and those after it that the last one shows.
STEP, AFTER = 16, 16

#: Views that one task learns from in a pass, about.
SHARE_VIEWS = 1 << 12

#: Scores of held-back findings are counted in steps of this size.
SCORE_STEP = 1 / 256

#: Share of the held-back secrets that the threshold must recall.
RECALL = 0.98

EMBED, WIDTH, FILTERS, EPOCHS, BATCH = 8, 5, 24, 6, 64


def pattern_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """(start, kind number, end) of the patterns' matches, and (start, end) of other candidates.

    What is left of a candidate on either side of a match is a candidate too, if it is long enough.

    Keys, hexadecimal strings and candidates hold no white space, so only long words are
    searched for them.
    """
    found, others, at = [], [], 0
    lower = text.lower()
    if any(name in lower for name in ASSIGN_NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    for word in text.split():
        if len(word) < 16:
            continue
        start = text.index(word, at)
        at = start + len(word)
        found += [(start + m.start(), 1, start + m.end()) for m in ACCESS.finditer(word)]
        found += [(start + m.start(), 2, start + m.end()) for m in HEX.finditer(word)]
        others += [(start + m.start(), start + m.end()) for m in CANDIDATE.finditer(word)]
    found.sort()
    left = []
    for start, end in others:
        for a, _, b in found:
            if start < b and a < end:
                left += [m.span() for m in CANDIDATE.finditer(text, start, max(start, a))]
                start = b
        left += [m.span() for m in CANDIDATE.finditer(text, start, max(start, end))]
    return found, left


def view(text: str, start: int, end: int) -> bytes:
    """What the network sees from one place of a candidate on: character codes and the length left."""
    seen = text[max(0, start - BEFORE):start].rjust(BEFORE, "\0") + text[start:start + WINDOW - BEFORE]
    codes = seen.encode("ascii", "replace").ljust(WINDOW, b"\0")
    return codes + bytes([min(end - start, WINDOW - BEFORE)])


def views(text: str, start: int, end: int, blank: bool = False) -> list[bytes]:
    """Overlapping views that show all of a candidate and the text after it, or ``blank`` around it."""
    if blank:
        text, start, end = text[start:end], 0, end - start
    last = max(start, end + AFTER - (WINDOW - BEFORE))
    return [view(text, at, end) for at in [*range(start, last, STEP), last]]


@dataclass
class SecretNet:
    """Character embedding, one convolution, its maximum over the window, one output."""

    embed: np.ndarray
    kernel: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: float = 1.0

    def layers(self, views: np.ndarray):
        codes, length = views[:, :WINDOW], views[:, WINDOW:]
        at = np.arange(WINDOW)
        inside = (at >= BEFORE) & (at < BEFORE + length)
        x = np.concatenate([self.embed[codes], inside[:, :, None]], axis=2)
        patches = np.lib.stride_tricks.sliding_window_view(x, WIDTH, axis=1).reshape(len(x), WINDOW - WIDTH + 1, -1)
        maps = patches @ self.kernel + self.bias
        best = maps.argmax(axis=1)
        pooled = np.maximum(np.take_along_axis(maps, best[:, None], axis=1)[:, 0], 0)
        return codes, patches, best, pooled, pooled @ self.out[:-1] + self.out[-1]

    def logits(self, rows: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(0), *(self.layers(rows[i:i + 256])[-1] for i in range(0, len(rows), 256))])

    def chance(self, views: list[bytes]) -> np.ndarray:
        """Calibrated chance that each view shows a secret."""
        logits = self.logits(np.frombuffer(b"".join(views), np.uint8).reshape(-1, WINDOW + 1))
        return 1 / (1 + np.exp(-(self.scale[0] * logits + self.scale[1])))

    def weights(self) -> list[np.ndarray]:
        return [self.embed, self.kernel, self.bias, self.out]


def untrained(rng: np.random.Generator) -> SecretNet:
    """A network with random weights whose threshold lets nothing pass."""
    return SecretNet(rng.normal(0, 0.5, (128, EMBED)), rng.normal(0, 0.15, ((EMBED + 1) * WIDTH, FILTERS)),
                     np.zeros(FILTERS), rng.normal(0, 0.2, FILTERS + 1), threshold=np.inf)


def learn(net: SecretNet, views: np.ndarray, labels: np.ndarray, rng: np.random.Generator, epochs: int) -> None:
    """Change the network's weights by some passes over the views."""
    weights = net.weights()
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // BATCH)):
            codes, patches, best, pooled, logit = net.layers(views[batch])
            error = (1 / (1 + np.exp(-logit)) - labels[batch]) / len(batch)
            back = error[:, None] * net.out[:-1] * (pooled > 0)
            chosen = np.take_along_axis(patches, best[:, :, None], axis=1)
            to_patch = (back[:, :, None] * net.kernel.T).reshape(len(batch), FILTERS, EMBED + 1, WIDTH)[:, :, :EMBED]
            to_embed = np.zeros_like(net.embed)
            places = np.take_along_axis(codes, (best[:, :, None] + np.arange(WIDTH)).reshape(len(batch), -1), axis=1)
            np.add.at(to_embed, places.ravel(), to_patch.transpose(0, 1, 3, 2).reshape(-1, EMBED))
            slopes = [to_embed, np.einsum("nfp,nf->pf", chosen, back), back.sum(axis=0),
                      np.append(pooled.T @ error, error.sum())]
            step += 1
            for w, slope, m, v in zip(weights, slopes, first, second):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope ** 2 - v)
                w -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)


def calibrate(net: SecretNet, logit: np.ndarray, truth: np.ndarray, counts: np.ndarray) -> None:
    """Set scale and threshold by held-back findings: their scores, labels and how many have each."""
    a, b = 1.0, 0.0
    share = counts / counts.sum()
    for _ in range(200):
        miss = (1 / (1 + np.exp(-(a * logit + b))) - truth) * share
        a, b = a - 0.05 * ((miss * logit).sum() + 0.01 * (a - 1)), b - 0.05 * miss.sum()
    net.scale = (float(a), float(b))
    secret = truth == 1
    order = np.argsort(logit[secret])
    passed = np.cumsum(counts[secret][order])
    lowest = logit[secret][order][np.searchsorted(passed, int((1 - RECALL) * passed[-1]), "right")]
    net.threshold = float(1 / (1 + np.exp(-(a * lowest + b))))


def train(views: np.ndarray, labels: np.ndarray, owners: np.ndarray | None = None, seed: int = 5) -> SecretNet:
    """Train on three quarters of the findings; calibrate and set the threshold on the rest.

    ``owners`` numbers the finding of each view, from 0 and in order; without it each view is
    a finding.  A finding scores as its highest view does.
    Without findings of both labels the network is untrained and its threshold lets nothing pass.
    """
    rng = np.random.default_rng(seed)
    net = untrained(rng)
    owners = np.arange(len(labels)) if owners is None else owners
    order = rng.permutation(len(np.unique(owners)))
    apart = np.isin(owners, order[: len(order) // 4])
    held, used = np.flatnonzero(apart), np.flatnonzero(~apart)
    if not (0 < labels[held].sum() < len(held)):
        return net
    learn(net, views[used], labels[used], rng, EPOCHS)
    firsts = np.flatnonzero(np.diff(owners[held], prepend=-1))
    calibrate(net, np.maximum.reduceat(net.logits(views[held]), firsts), labels[held][firsts], np.ones(len(firsts)))
    return net


def looks_random(candidate: str) -> bool:
    turns = [m.start() for m in TURN.finditer(candidate)]
    return any(b - a < NEAR for a, b in zip(turns, turns[TURNS - 1:]))


def labelled(text: str) -> list[tuple[str, int, int, int]]:
    """(text, start, end, label) of the findings in a text, assigned values without their names."""
    found, others = pattern_spans(text)
    out = []
    for start, kind, end in found:
        if kind:
            out.append((text, start, end, 1))
        else:
            value, before = ASSIGN.match(text, start).start(2), text[max(0, start - BEFORE):start]
            out.append((before + text[value:end + WINDOW], len(before), len(before) + end - value, 1))
    return out + [(text, s, e, 0) for s, e in others if not looks_random(text[s:e])]


def findings(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Every view of the labelled findings of all texts: (finding, view, label), label 1 for what the patterns caught.

    ``finding`` is the same for all views of one finding and for its copies.
    """
    def rows(text):
        for n, (t, s, e, y) in enumerate(labelled(text)):
            seen = views(t, s, e, blank=(s + n) % 2 == 0)
            finding = xxhash.xxh64_intdigest(b"".join(seen), y) - (1 << 63)
            yield from ({"finding": finding, "view": v, "label": y} for v in dict.fromkeys(seen))

    name = free_name(df, "found")
    listed = map_texts(df.select(text_col), text_col, lambda: lambda texts: [[[*rows(t)] for t in texts]],
                       f"`{name}` array<struct<finding: long, view: binary, label: int>>")
    return listed.select(F.explode(name).alias("f")).select("f.*")


def as_views(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, WINDOW + 1)


def averaged_pass(found: DataFrame, net: SecretNet, seed: int) -> None:
    """One pass over all findings: each share changes a copy of the network, and the copies are averaged."""
    def run(table):
        table = table.sort_by([("finding", "ascending"), ("view", "ascending")])
        own = SecretNet(*(w.copy() for w in net.weights()))
        learn(own, as_views(table["view"]), table["label"].to_numpy().astype(float), np.random.default_rng(seed), 1)
        return pa.table({"weights": [np.concatenate([w.ravel() for w in own.weights()]).tobytes()], "n": [table.num_rows],
                         "share": [table["share"][0].as_py()]})

    learnt = sorted(found.groupBy("share").applyInArrow(run, "weights binary, n long, share long").collect(), key=lambda r: r.share)
    mean, at = np.average([np.frombuffer(r.weights) for r in learnt], axis=0, weights=[r.n for r in learnt]), 0
    for w in net.weights():
        w[...] = mean[at:at + w.size].reshape(w.shape)
        at += w.size


def scored_findings(found: DataFrame, net: SecretNet) -> DataFrame:
    """(label, step, n): how many findings have their highest score in each step."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch["finding"], batch["label"], pa.array(net.logits(as_views(batch["view"])))],
                                                 names=["finding", "label", "logit"])

    scores = found.select("finding", "view", "label").mapInArrow(run, "finding long, label int, logit double")
    return (scores.groupBy("finding", "label").agg(F.max("logit").alias("logit"))
            .groupBy("label", F.floor(F.col("logit") / SCORE_STEP).alias("step")).agg(F.count(F.lit(1)).alias("n")))


def fit(df: DataFrame, text_col: str = "text", share_views: int = SHARE_VIEWS) -> SecretNet:
    """A network trained on three quarters of the findings of all texts and calibrated on the rest.

    Copies of a finding count once.  Tasks learn from about ``share_views`` views each.  Without
    findings of both labels in either part the network lets nothing pass.
    """
    net = untrained(np.random.default_rng(5))
    found = reliable_checkpoint(findings(df, text_col).distinct())
    apart = F.pmod("finding", F.lit(4)) == 0
    sizes = {(r.apart, r.label): r.n for r in found.groupBy(apart.alias("apart"), "label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 4:
        return net
    shares = -(-(sizes[False, 0] + sizes[False, 1]) // share_views)
    # a number of partitions, as shares are small but take long to learn from
    used = found.where(~apart).withColumn("share", F.pmod(F.xxhash64("finding", "view"), F.lit(shares))).repartition(shares, "share")
    for n in range(EPOCHS):
        averaged_pass(used, net, n)
    scores = scored_findings(found.where(apart), net).toPandas().sort_values(["step", "label"])
    calibrate(net, scores["step"].to_numpy() * SCORE_STEP, scores["label"].to_numpy(float), scores["n"].to_numpy(float))
    return net


def all_spans(texts: list[str], net: SecretNet) -> list[list[tuple[int, int, int]]]:
    """(start, kind number, end) of all secrets in each text, in order."""
    found, seen, firsts, owners = [], [], [], []
    for n, text in enumerate(texts):
        spans, others = pattern_spans(text)
        found.append(spans)
        for s, e in others:
            firsts.append(len(seen))
            seen += views(text, s, e)
            owners.append((n, s, e))
    best = np.maximum.reduceat(net.chance(seen), firsts).tolist() if seen else []
    for (n, s, e), chance in zip(owners, best):
        if chance >= net.threshold:
            found[n].append((s, 3, e))
    return [sorted(spans) for spans in found]


def find_secrets(df: DataFrame, net: SecretNet, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """Add all secrets of every whole text as (kind, start, end), in code points, end exclusive.

    Patterns of different kinds may overlap; the network's spans overlap no other.  A null or
    empty text has none.
    """
    def make():
        return lambda texts: [[[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in spans]
                               for spans in all_spans(texts, net)]]

    return map_texts(df, text_col, make, f"`{spans_col}` array<struct<kind: string, start: int, end: int>>")


def redact(df: DataFrame, net: SecretNet, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace every secret in the text column by ``mark``; overlapping ones by a single mark.

    Null texts stay null.
    """
    def make():
        def compute(texts):
            out = []
            for text, spans in zip(texts, all_spans(texts, net)):
                parts, at = [], 0
                for start, _, end in spans:
                    if start >= at:
                        parts += [text[at:start], mark]
                    at = max(at, end)
                out.append("".join(parts) + text[at:])
            return [out]
        return compute

    name = free_name(df, "redacted")
    clean = map_texts(df, text_col, make, f"`{name}` string")
    return clean.select(*[F.when(F.col(text_col).isNotNull(), F.col(name)).alias(c) if c == text_col else F.col(f"`{c}`")
                          for c in df.columns])


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def secret_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the patterns' matches, their digest, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, fit(docs)).drop("text")
    base = F.filter("spans", lambda x: x["kind"] != "model")

    def count(kind):
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
