"""Exact token counts at every prefix of a text, for byte-pair encodings over bytes.

The last token of an encoded prefix is the one token that ends there and goes
together with the last token of what comes before it. So one pass from left to
right finds the count of every prefix: the count before that token plus one. With these
counts at hand, questions such as "where must this text be cut to fit 512 tokens" or "how many tokens
has its first half" need no further encoding.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexlog.llm.tables import read

LIMIT = 512
CACHED_WORDS = 500_000
TEXTS_AT_ONCE = 4_000
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WIDE_SPACE = re.compile(r"\s (?:\s|$)")


class PrefixCounter:
    """Token counts of prefixes under the vocabulary of a byte-level ``tokenizer.json`` file.

    Special tokens of the file count as one token where their string stands in a text.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        raw = lambda token: bytes(byte_of[c] for c in token)
        special = [t["content"] for t in spec["added_tokens"]]
        self.ids = {raw(t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.longest = max(map(len, self.ids))
        self.split: dict[int, tuple[int, int]] = {}
        self.rank: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = (self.ids[raw(t)] for t in (merge.split(" ") if isinstance(merge, str) else merge))
            merged = self.ids[raw("".join(merge.split(" ") if isinstance(merge, str) else merge))]
            self.rank[left, right] = rank
            self.split.setdefault(merged, (left, right))
        self.made = {token: self.rank[pair] for token, pair in self.split.items()}
        self.fits: dict[int, bool] = {}
        self.pieces = regex.compile(PIECES)
        self.special = regex.compile("|".join(regex.escape(s) for s in sorted(special, key=len, reverse=True)) or r"(?!)")
        self.previous, self.counts, self.last = b"", [0], [-1]
        self.total: dict[str, int] = {}
        self.words: dict[str, int] = {}

    def compatible(self, left: int, right: int) -> bool:
        """Whether the encoding of the two tokens' joint bytes is these two tokens.

        It is not when some merge across their border would have come before the merges
        that made them.
        """
        a, b, limit, answer = left, right, len(self.rank), True
        while True:
            crossing = self.rank.get((a, b))
            if crossing is not None and crossing < limit:
                answer = False
                break
            made_a, made_b = self.made.get(a, -1), self.made.get(b, -1)
            if made_a < 0 and made_b < 0:
                break
            if made_a > made_b:
                limit, a = made_a, self.split[a][1]
            else:
                limit, b = made_b + 1, self.split[b][0]  # the same merge goes to the leftmost place first
        self.fits[left << 32 | right] = answer
        return answer

    def byte_counts(self, piece: bytes) -> list[int]:
        """Token count of every byte prefix of one piece, from the empty one on.

        What the piece shares with the one before it is not counted again, so sorted pieces go fastest.
        The list is reused by the next call.
        """
        counts, last, previous = self.counts, self.last, self.previous
        same = 0
        for a, b in zip(piece, previous):
            if a != b:
                break
            same += 1
        del counts[same + 1 :], last[same + 1 :]
        self.previous = piece
        token_of, fits = self.ids.get, self.fits.get
        for end in range(same + 1, len(piece) + 1):
            # Exactly one token fits at each place; short ones are the likeliest.
            for start in range(end - 1, max(-1, end - 1 - self.longest), -1):
                token = token_of(piece[start:end])
                if token is None:
                    continue
                if start:
                    before = last[start]
                    fit = fits(before << 32 | token)
                    if fit is None:
                        fit = self.compatible(before, token)
                    if not fit:
                        continue
                counts.append(counts[start] + 1)
                last.append(token)
                break
        return counts

    def split_word(self, word: str) -> list[str]:
        """The pieces of a word with the space before it; the two common shapes need no pattern."""
        letters = word[1:] if word[:1] == " " else word
        if letters.isalpha():
            return [word]
        if letters[-1:] in (",", ".") and letters[:-1].isalpha():
            return [word[:-1], word[-1]]
        return self.pieces.findall(word)

    def count(self, text: str) -> int:
        """Token count of a whole text."""
        return self.count_texts([text])[0]

    def count_texts(self, texts: list[str]) -> list[int]:
        """Token counts of many texts, each the sum over its words, counted once with the space before them.

        A space with white space on both sides, or at the end, belongs to a longer run; such texts are
        split into pieces as a whole. Counts of words seen before are remembered, within a fixed bound.
        """
        parts, owner, specials = [], [], []
        for i, text in enumerate(texts):
            found = self.special.split(text) if self.special.search(text) else [text]
            specials.append(len(found) - 1)
            for part in found:
                owner.append(i)
                if WIDE_SPACE.search(part):
                    parts.append([part])
                else:
                    first, *others = part.split(" ")
                    parts.append([first, *(" " + w for w in others)])
        words = self.words
        if len(words) > CACHED_WORDS:
            words.clear()
            self.total.clear()
            self.fits.clear()
        split = {w: self.split_word(w) for w in set().union(*parts) if w not in words}
        total = self.total
        for piece in sorted(set().union(*split.values()) - total.keys()):
            total[piece] = self.byte_counts(piece.encode("utf-8", "replace"))[-1]
        for word, pieces in split.items():
            words[word] = sum(map(total.__getitem__, pieces))
        for i, part in zip(owner, parts):
            specials[i] += sum(map(words.__getitem__, part))
        return specials

    def prefix_counts(self, text: str) -> np.ndarray:
        """Token count of ``text[:i]`` for every i from 0 to the length of the text, each exact.

        White space before a word splits differently once the word follows, and so does a special token
        or an apostrophe cut short; only prefixes that end inside such a place are counted anew.
        """
        counts = np.zeros(len(text) + 1, dtype=np.int64)
        spans, end = [], 0
        for match in self.special.finditer(text):
            spans += [(end + m.start(), m.group(), False) for m in self.pieces.finditer(text[end : match.start()])]
            spans.append((match.start(), match.group(), True))
            end = match.end()
        spans += [(end + m.start(), m.group(), False) for m in self.pieces.finditer(text[end:])]
        for i, (start, piece, special) in enumerate(spans):
            if special or piece[0].isspace() or piece[0] == "'" or (i and spans[i - 1][1].isspace()):
                first = start
                while i and spans[i - 1][1].isspace() and not spans[i - 1][2]:
                    i -= 1
                    first = spans[i][0]
                base = counts[first]
                for cut in range(start + 1, start + len(piece)):
                    counts[cut] = base + self.count(text[first:cut])
                counts[start + len(piece)] = base + self.count(text[first : start + len(piece)])
            else:
                by_byte = self.byte_counts(piece.encode("utf-8", "replace"))
                ends = np.cumsum([len(c.encode("utf-8", "replace")) for c in piece])
                counts[start + 1 : start + len(piece) + 1] = counts[start] + np.array(by_byte)[ends]
        return counts

    def cut_to(self, text: str, limit: int) -> str:
        """The longest prefix that has at most ``limit`` tokens."""
        return text[: int(np.flatnonzero(self.prefix_counts(text) <= limit)[-1])]


def count_tokens(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Adds n_tokens to every row; a null text has none. The tokenizer file must exist on every executor."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PrefixCounter(tokenizer_path)
        for texts in batches:
            counts = []
            for start in range(0, len(texts), TEXTS_AT_ONCE):
                counts += counter.count_texts([t or "" for t in texts[start : start + TEXTS_AT_ONCE]])
            yield pd.Series(counts, dtype="int64")

    kept = [c for c in docs.columns if c != "n_tokens"]
    return docs.select(*kept, count(F.col(text_col)).alias("n_tokens"))


def count_document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``LIMIT`` tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read(spark, tables_dir, "documents")
    return count_tokens(docs.select("doc_id", "text"), path).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > LIMIT).alias("over_limit"),
    )
