"""Toxicity by a subsequence string kernel and a support vector machine.

Two strings are similar when they share subsequences of three characters;
every character skipped inside one costs a factor. So ``id.iot`` and
``i d i o t`` stay close to the plain insult. The machine is trained in the space
spanned by landmark strings (Nyström) and then folded back into one weight per
subsequence, so scoring a word costs the same however many landmarks there are.

Labels mark whole texts, not the offending word. So the strings that set toxic texts apart
stand for them in training, against all strings of the clean texts.

Some strings are toxic wherever they stand. Others turn up in clean texts too, and only their repetition tells.
Each kind has a machine of its own: the worst string of a text decides for the first, the evidence of all its strings
added up for the second, less what the length of the text explains.
"""

from __future__ import annotations

import math
import re
import string
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexlog.llm.tables import fold, labelled_sample, read

LABELLED_ROWS = 1200  # of each label, at most
LANDMARKS = 300
REJECT = 0.7
FALSE_ALARM = 5
PENALTY = 0.3
DECAY = 0.6  # for each skipped character
REPEATS = 3  # times that a text holds a part before its repetition counts
SPAN = 6  # longest stretch that a subsequence may cover
CODES = 64
CACHED_STRINGS = 250_000
TEXTS_AT_ONCE = 250  # whose strings are held in memory together
CHUNK = 20_000

SPACED_OUT = re.compile(r"(?<!\S)\w(?:[ .*_-]+\w(?!\w)){2,}")
LONG_RUN = re.compile(r"(.)\1{2,}")
OFFSETS = [(i, j) for j in range(2, SPAN) for i in range(1, j)]


def strings_of(text: str | None) -> Counter[str]:
    """How often a text holds each lower-case string; letters written apart count as one string too."""
    text = (text or "").lower()
    found = Counter([w.strip(string.punctuation) for w in text.split()])
    found.update("".join(c for c in run if c.isalnum()) for run in SPACED_OUT.findall(text))
    del found[""]
    return found


def encode(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Character codes of all strings in one array, with room after each, and where each one starts.

    Code 0 is the room between strings. A character said over and over counts twice. The ends of a string count as characters (62, 63), so
    a whole word differs from a part of one.
    """
    room = "\0" * (SPAN - 1)
    strings = [LONG_RUN.sub(r"\1\1", s) for s in strings]
    text = np.frombuffer("".join(f"\x01{s}\x02{room}" for s in strings).encode("utf-32-le", "replace"), dtype=np.uint32)
    codes = np.where(text < 128, np.where(text >= 64, text % 32 + 1, 33 + text % 7), 40 + text % 22)
    codes[text == 0], codes[text == 1], codes[text == 2] = 0, 62, 63
    return codes.astype(np.int32), np.flatnonzero(text == 1)


def lengths_norm(length: np.ndarray) -> np.ndarray:
    """Norm of the subsequence weights of a string with so many characters, its two ends included."""
    return np.sqrt(sum(np.maximum(length - j, 0) * DECAY ** (2 * (j - 2)) for _, j in OFFSETS) + 1e-9)


def string_scores(strings: list[str], table: np.ndarray) -> np.ndarray:
    """Kernel expansion of every string for each column of the table: the weights of its subsequences, by their norm."""
    scores = [np.zeros((0, table.shape[1]))]
    for start in range(0, len(strings), CHUNK):
        part = strings[start : start + CHUNK]
        codes, starts = encode(part)
        first, second = codes * CODES**2, codes * CODES
        total = np.zeros((len(codes), table.shape[1]))
        for i, j in OFFSETS:
            total[:-j] += DECAY ** (j - 2) * table[first[:-j] + second[i : i - j] + codes[j:]]
        length = np.diff(np.r_[starts, len(codes)]) - (SPAN - 1)
        scores.append(np.add.reduceat(total, starts) / lengths_norm(length)[:, None])
    return np.concatenate(scores)


def kernel_map(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows of a few strings, and the subsequence that each column stands for."""
    codes, starts = encode(strings)
    owner = np.searchsorted(starts, np.arange(len(codes)), side="right") - 1
    rows, found, weights = [], [], []
    for i, j in OFFSETS:
        at = np.flatnonzero((codes[:-j] > 0) & (codes[i : i - j] > 0) & (codes[j:] > 0))
        rows.append(owner[at])
        found.append((codes[at] * CODES + codes[at + i]) * CODES + codes[at + j])
        weights.append(np.full(len(at), DECAY ** (j - 2)))
    columns, column = np.unique(np.concatenate(found), return_inverse=True)
    out = np.zeros((len(strings), len(columns)), dtype=np.float32)
    np.add.at(out, (np.concatenate(rows), column), np.concatenate(weights))
    out /= lengths_norm(np.diff(np.r_[starts, len(codes)]) - (SPAN - 1))[:, None]
    return out, columns


def without_copies(bags: list[Counter[str]], sketch: int = 12) -> list[Counter[str]]:
    """Drops near copies of earlier texts, whose chance words would pass for shared ones.

    Two texts count as copies when half of their ``sketch`` lowest string hashes agree.
    """
    kept, holders = [], {}
    for bag in bags:
        lowest = sorted(zlib.crc32(s.encode("utf-8", "replace")) for s in bag)[:sketch]
        agree = Counter(k for h in lowest for k in holders.get(h, ()))
        if max(agree.values(), default=0) * 2 < len(lowest):
            for h in lowest:
                holders.setdefault(h, []).append(len(kept))
            kept.append(bag)
    return kept


def parts(s: str, size: int) -> set[str]:
    """Runs of ``size`` characters of a string, its two ends included."""
    s = f"^{s}$"
    return {s[i : i + size] for i in range(max(len(s) - size + 1, 1))}


def telling_parts(toxic: list[Counter[str]], clean: list[Counter[str]], size: int, times: int = 1) -> set[str]:
    """Parts that hardly any clean text holds ``times`` times or more, but so many toxic ones that chance does not explain it.

    A likelihood-ratio test over all parts singles them out.
    """
    known: dict[str, set[str]] = {}

    def presence(bags: list[Counter[str]]) -> Counter[str]:
        found = Counter()
        for bag in bags:
            held = Counter()
            for s, n in bag.items():
                if s not in known:
                    known[s] = parts(s, size)
                for p in known[s]:
                    held[p] += n
            found.update(p for p, n in held.items() if n >= times)
        return found

    bad, good = presence(toxic), presence(clean)
    share = len(toxic) / (len(toxic) + len(clean))
    needed = math.log(len(bad) + 1) + 3

    def telling(bad: int, good: int) -> bool:
        own = bad / (bad + good)
        return own > 0.9 and bad * math.log(own / share) + (good and good * math.log((1 - own) / (1 - share))) > needed

    return {p for p, n in bad.items() if telling(n, good[p])}


def fit_svm(x: np.ndarray, y: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """Linear machine with squared hinge loss by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        gap = 1 - y * (x @ w)
        xs, on = x[gap > 0], gap > 0
        step = np.linalg.solve(xs.T @ xs + penalty * np.eye(len(w)), xs.T @ (y[on] * gap[on]) - penalty * w)
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return w


@dataclass(frozen=True)
class ToxicityModel:
    """``table`` has two weights per subsequence: for strings toxic by themselves, and for those whose repetition tells.

    A text scores ``REJECT`` when its worst string reaches ``threshold``, or when the evidence of all its strings, less
    ``chance`` for each string, reaches ``repeated``.
    """

    table: np.ndarray
    threshold: float
    repeated: float
    chance: float
    steepness: float = 6.0

    def score(self, found: np.ndarray) -> np.ndarray:
        """Takes rows of ``bag_scores``."""
        worst, evidence, n = found.T
        above = np.maximum(worst - self.threshold, evidence - self.chance * n - self.repeated)
        shift = np.log(REJECT / (1 - REJECT))
        return 1 / (1 + np.exp(-np.clip(self.steepness * above + shift, -500, 500)))


NEVER = 1e3  # a threshold that no text reaches
NOTHING_TOXIC = ToxicityModel(np.zeros((CODES**3, 2)), NEVER, NEVER, 0.0)


def fit_strings(positive: list[str], others: list[str], judge: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], bias: bool, rounds: int):
    """Trains the machine on toxic strings against ``others``; returns its table and the threshold for texts.

    ``judge`` gives the values of the toxic and of the clean texts under a table. Every round adds the
    hardest of the others; the round that separates the texts best stays. A clean text taken for toxic weighs ``FALSE_ALARM`` times a missed one.
    """
    random = np.random.default_rng(7).permutation(len(others))[: 2 * LANDMARKS]
    negative = sorted(others[i] for i in random)
    best = None
    for _ in range(rounds):
        rows, columns = kernel_map(positive + negative)
        landmarks = rows[: len(positive) + LANDMARKS]
        values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
        keep = values > 1e-3
        whiten = vectors[:, keep] / np.sqrt(values[keep])
        y = np.r_[np.ones(len(positive)), -np.ones(len(negative))]
        x = (rows @ landmarks.T) @ whiten
        learned = fit_svm(np.hstack([x, np.ones((len(x), 1))]) if bias else x, y)[: x.shape[1]]
        table = np.zeros((CODES**3, 1))
        table[columns, 0] = landmarks.T @ (whiten @ learned)

        high, low = judge(table)
        cuts = np.unique(np.r_[high, low])
        cuts = np.r_[cuts[0] - 1, (cuts[1:] + cuts[:-1]) / 2, cuts[-1] + 1]
        wrong = np.searchsorted(np.sort(high), cuts) / len(high) + FALSE_ALARM * (1 - np.searchsorted(np.sort(low), cuts) / max(len(low), 1))
        least = cuts[wrong <= wrong.min() + 1e-12]
        if best is None or wrong.min() < best[0]:
            best = wrong.min(), table, float(least[len(least) // 2])
        hardest = np.argsort(-string_scores(others, table)[:, 0], kind="stable")[:LANDMARKS]
        negative = sorted({*negative, *(others[i] for i in hardest)})
    return best[1], best[2]


def most_common(strings: Counter[str]) -> list[str]:
    return [s for s, _ in sorted(strings.items(), key=lambda x: (-x[1], x[0]))[:LANDMARKS]]


def fit_toxicity(texts: list[str], labels: np.ndarray, rounds: int = 4) -> ToxicityModel:
    """Trains both machines on labelled texts; the second learns from the toxic texts that the first one misses.

    Without toxic examples, or when nothing sets them apart, every text scores 0.
    """
    toxic = [s for t, y in zip(texts, labels) if y for s in [strings_of(t)] if s]
    clean = [s for t, y in zip(texts, labels) if not y for s in [strings_of(t)] if s]
    if not toxic:
        return NOTHING_TOXIC
    spotless = set().union(*clean)
    clean_strings = sorted(spotless) or ["\x03"]
    table, threshold, repeated, chance = np.zeros((CODES**3, 2)), NEVER, NEVER, 0.0

    different = without_copies(toxic)
    marks = telling_parts(different, clean, 4)
    suspects = Counter(s for bag in different for s in bag if s not in spotless and not marks.isdisjoint(parts(s, 4)))
    if suspects:
        judge = lambda t: (bag_scores(toxic, t)[:, 0], bag_scores(clean, t)[:, 0] if clean else np.array([-1.0]))
        table[:, :1], threshold = fit_strings(most_common(suspects), clean_strings, judge, True, rounds)
        toxic = [bag for bag, worst in zip(toxic, bag_scores(toxic, table)[:, 0]) if worst < threshold]

    marks = telling_parts(different, clean, 5, REPEATS) if toxic and clean else set()
    if marks:
        marked = {s for s in spotless.union(*toxic) if not marks.isdisjoint(parts(s, 5))}
        rate = lambda bags: (sum(n for bag in bags for s, n in bag.items() if s in marked) + 1) / sum(bag.total() for bag in bags)
        often, seldom = rate(toxic), rate(clean)
        # Where the likelihoods of both rates are equal, each string of a text calls for this much evidence.
        chance = max((often - seldom) / math.log(often / seldom), 0.0) if often != seldom else seldom

        def judge(t: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            both = np.hstack([np.zeros_like(t), t])
            return tuple(found[:, 1] - chance * found[:, 2] for found in (bag_scores(toxic, both), bag_scores(clean, both)))

        positive = most_common(Counter(s for bag in without_copies(toxic) for s in bag if s in marked))
        others = [s for s in clean_strings if s not in marked] or ["\x03"]
        table[:, 1:], repeated = fit_strings(positive, others, judge, False, rounds)
    return ToxicityModel(table, threshold, repeated, chance) if suspects or marks else NOTHING_TOXIC


def bag_scores(bags: list[Counter[str]], table: np.ndarray) -> np.ndarray:
    """For each text its highest string score, the evidence of all its strings by the last column, and their number."""
    strings = sorted(set().union(*bags))
    scores = string_scores(strings, table)
    worst = dict(zip(strings, scores[:, 0].tolist()))
    return text_scores(bags, worst, evidence_of(strings, scores[:, -1]))


def evidence_of(strings: list[str], scores: np.ndarray) -> dict[str, float]:
    """What clearly toxic strings are worth: from 0 halfway to the margin of the machine up to 1 on it.

    Common short strings lie just above the boundary, and their number would drown the rest.
    """
    return {strings[i]: min(2 * float(scores[i]) - 1, 1.0) for i in np.flatnonzero(scores > 0.5)}


def text_scores(bags: list[Counter[str]], worst: dict[str, float], evidence: dict[str, float]) -> np.ndarray:
    rows = [
        (max(map(worst.__getitem__, bag), default=-NEVER), sum(evidence[s] * bag[s] for s in sorted(evidence.keys() & bag.keys())), bag.total())
        for bag in bags
    ]
    return np.array(rows, dtype=float).reshape(-1, 3)


def learn_toxicity(docs: DataFrame, labels: DataFrame, rows_per_label: int = LABELLED_ROWS) -> ToxicityModel:
    """Fits on at most ``rows_per_label`` labelled documents of each label."""
    rows = labelled_sample(docs, labels, "toxic", rows_per_label).orderBy("doc_id", "text", "label").collect()
    return fit_toxicity([r["text"] for r in rows], np.array([r["label"] for r in rows], dtype=int))


def text_scorer(model: ToxicityModel) -> Callable[[pd.Series], np.ndarray]:
    """A function that scores texts a few at a time and remembers the strings it has seen, both within a fixed bound."""
    worst: dict[str, float] = {}
    evidence: dict[str, float] = {}

    def score_few(texts: pd.Series) -> np.ndarray:
        bags = [strings_of(t) for t in texts]
        if len(worst) > CACHED_STRINGS:
            worst.clear()
            evidence.clear()
        new = [s for s in set().union(*bags) if s not in worst]
        scores = string_scores(new, model.table)
        worst.update(zip(new, scores[:, 0].tolist()))
        evidence.update(evidence_of(new, scores[:, 1]))
        return model.score(text_scores(bags, worst, evidence))

    def score(texts: pd.Series) -> np.ndarray:
        parts = [score_few(texts.iloc[i : i + TEXTS_AT_ONCE]) for i in range(0, len(texts), TEXTS_AT_ONCE)]
        return np.concatenate([np.zeros(0), *parts])

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Adds toxicity (0 to 1) and toxic to every row; a text without a word scores lowest."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        found = text_scorer(model)
        for texts in batches:
            yield pd.Series(found(texts))

    kept = [c for c in docs.columns if c not in ("toxicity", "toxic")]
    return docs.select(*kept, score(F.col(text_col)).alias("toxicity")).withColumn("toxic", F.col("toxicity") >= REJECT)


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labelled ones.

    Returns doc_id, held_out (not learned from), score and predicted (1 from ``REJECT`` on).
    """
    docs = read(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = learn_toxicity(docs, read(spark, tables_dir, "labels").filter(~held_out))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        F.col("toxic").cast("int").alias("predicted"),
    )
