"""Language identification by compression.

Each language gets a zstandard raw-content dictionary cut from known texts. A
text compresses best with the dictionary of its own language, because that one
already holds its common words and endings. Texts are compressed in blocks, so
the dictionary counts as much at the end of a long text as at its start.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from lexlog.llm.tables import fold, read

DOCS_PER_LANGUAGE = 600  # known texts read for each dictionary
DICTIONARY_BYTES = 32 * 1024
BLOCK_BYTES = 4096
NARROW_MARGIN = 0.01  # the runner-up needs less than 1 % more bytes: not reliable
LEVEL = 6

NOT_LETTERS = re.compile(r"[\W\d_]+")

RESULT = "lang_best string, score double, reliable boolean"


def letters_only(text: str) -> bytes:
    """Lower-case words with single spaces between; digits and symbols say nothing about a language."""
    return NOT_LETTERS.sub(" ", text.lower()).strip().encode("utf-8", "replace")


def learn_dictionaries(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> dict[str, bytes]:
    """Dictionary content per language, from the columns doc_id, text and lang.

    At most ``docs_per_language`` documents of each language are read, chosen by
    a hash of the id. Every document gives an equal share of the dictionary, from a place in its text
    that a hash chooses, so what many texts begin with doesn't fill it.
    """
    known = docs.filter(F.col("lang").isNotNull()).select("doc_id", "lang")
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))
    # Twice as many as needed pass the hash, which leaves few to rank however large the language is.
    likely = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("n") < 2_000_000 * docs_per_language
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
    chosen = (
        known.join(F.broadcast(sizes), "lang")
        .filter(likely)
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= docs_per_language)
        .select("doc_id", F.col("lang").alias("known"))
    )
    share = DICTIONARY_BYTES // docs_per_language - 1
    width = 2 * share  # digits and symbols fall away
    place = 1 + F.pmod(F.xxhash64("doc_id", F.lit(2)), F.greatest(F.char_length("text") - width, F.lit(1))).cast("int")
    rows = (
        docs.filter(F.col("text").isNotNull())
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "known", F.substring("text", place, F.lit(width)).alias("text"))
        .orderBy("doc_id", "text")
        .collect()
    )
    content: dict[str, list[bytes]] = {}
    for row in rows:
        content.setdefault(row["known"], []).append(letters_only(row["text"])[:share])
    return {lang: b" ".join(parts)[-DICTIONARY_BYTES:] for lang, parts in sorted(content.items()) if any(parts)}


def identify(docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text") -> DataFrame:
    """Adds lang_best, score and reliable to every row.

    ``lang_best`` is the language whose dictionary gives the smallest output, ties
    to the first name; ``und`` for a null text, a text without a letter, or when no
    language is known. ``score`` is the share of the best language when each
    byte saved counts as evidence (0 for ``und``). ``reliable`` is false when
    the runner-up comes within ``NARROW_MARGIN``, so callers can reject such rows.
    Columns of the input named like a result are replaced.
    """
    kept = [c for c in docs.columns if c not in ("lang_best", "score", "reliable")]

    @F.pandas_udf(RESULT)
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = list(dictionaries)
        compressors = []
        for name in names:
            content = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            compressors.append(zstandard.ZstdCompressor(dict_data=content, write_content_size=False).compress)

        def one(text: str | None) -> tuple[str, float, bool]:
            data = letters_only(text) if text else b""
            if not data or not names:
                return "und", 0.0, False
            blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
            sizes = [sum(len(compress(block)) for block in blocks) for compress in compressors]
            best = min(sizes)
            score = 1 / sum(math.exp(max(best - size, -700) / 2) for size in sizes)
            others = sorted(sizes)[1:]
            return names[sizes.index(best)], score, not others or others[0] >= best * (1 + NARROW_MARGIN)

        for texts in batches:
            yield pd.DataFrame([one(t) for t in texts], columns=["lang_best", "score", "reliable"])

    return docs.select(*kept, classify(F.col(text_col)).alias("_found")).select(*kept, "_found.*")


def predict_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with a known one.

    Returns doc_id, held_out (not learned from), lang_pred, score and reliable.
    A narrow margin still names the best language and clears ``reliable``.
    """
    docs = read(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    dictionaries = learn_dictionaries(docs.filter(~held_out))
    return identify(docs.select("doc_id", "text"), dictionaries).select(
        "doc_id", held_out.alias("held_out"), F.col("lang_best").alias("lang_pred"), "score", "reliable"
    )
