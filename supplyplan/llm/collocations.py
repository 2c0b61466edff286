"""Word pairs and longer phrases that stand together more often than chance explains.

Phrases are mined level by level. Each level keeps a table of the places where a
frequent phrase stands, sorted by piece of text and position. A place is joined with
the next one in its piece, which gives the phrases that are one word longer. These are
grouped and counted, and only places whose group is frequent are kept for the level
after.

Neighbouring places share words, so a run of them is stored as the stretch of text that
it covers: piece by piece, words in order. The documents themselves are the first such
table. Which groups are frequent is told to all tasks by a bitmap of fixed size. It can
let rare phrases pass, which costs time only, because frequent phrases are counted by
their words afterwards; it never drops a frequent one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyplan.llm.bitmap import key_bitmap, marked
from supplyplan.llm.storage import stored, table
from supplyplan.llm.wordhash import Words, word_runs, words

Batches = Iterator[pa.RecordBatch]
#: Different groups that one task counts, on average.
GROUPS_PER_TASK = 2_000_000
_PIECE_ENDS, _BLANKS = b".,;:!?\n\v\f\r", b" \t"


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    ends = np.zeros(256, bool)
    ends[list(_PIECE_ENDS)] = True
    in_word = lower.copy()
    in_word[0] = 255  # NUL is part of a word; no UTF-8 text holds byte 255.
    in_word[list(_PIECE_ENDS + _BLANKS)] = 0
    return lower, ends, in_word


_LOWER, _ENDS_PIECE, _IN_WORD = _tables()


def _runs(w: Words, size: int, salt: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the phrase of ``size`` words from each word on, and whether it lies in one piece.

    ``salt`` keeps the languages apart; it has a value for each text.
    """
    hashes, inside = word_runs(w, size)
    if len(hashes):
        ended = np.concatenate([[0], np.cumsum(_ENDS_PIECE[w.data])])
        inside = inside & (ended[w.end[size - 1:]] == ended[w.start[:len(hashes)]])
        hashes = hashes ^ np.repeat(salt, np.diff(w.at))[:len(hashes)]
    return hashes, inside


def _salts(batch: pa.RecordBatch) -> np.ndarray:
    """A hash of each row's language, the same in every task."""
    langs = batch.column("lang").dictionary_encode()
    of_each = [int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()) for lang in langs.dictionary.to_pylist()]
    return np.array(of_each, np.uint64)[langs.indices.to_numpy()]


def _batch_words(batch: pa.RecordBatch) -> Iterator[tuple[Words, np.ndarray]]:
    salts = _salts(batch)
    for w in words(batch.column("text"), _IN_WORD):
        yield w, salts[w.first:w.first + len(w.at) - 1]


def _group_hashes(size: int) -> Callable[[Batches], Batches]:
    """Count the phrases of ``size`` words by their hash, first within each batch."""
    def count(batches: Batches) -> Batches:
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for w, salt in _batch_words(batch):
                hashes, inside = _runs(w, size, salt)
                found.append(hashes[inside])
            group, n = np.unique(np.concatenate(found).view(np.int64), return_counts=True)
            yield pa.record_batch({"group": group, "n": n.astype(np.int32)})
    return count


def _text_of(w: Words, first: np.ndarray, size: np.ndarray, last_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of ``size[i]`` words from word ``first[i]`` on, in lower case with single
    spaces, each followed by ``last_byte[i]``; and where each ends."""
    ends = np.cumsum(size)
    word = np.repeat(first - (ends - size), size) + np.arange(size.sum())
    length = (w.end - w.start)[word] + 1
    stop = np.cumsum(length)
    source = np.repeat(w.start[word] - (stop - length), length) + np.arange(length.sum())
    text = _LOWER[w.data[np.minimum(source, len(w.data) - 1)]]
    text[stop - 1] = 32
    text[stop[ends - 1] - 1] = last_byte
    return text, stop[ends - 1]


def _strings(text: np.ndarray, begin: np.ndarray, total: int) -> pa.Array:
    """Consecutive parts of ``text`` as strings; part i starts at ``begin[i]``."""
    offsets = np.append(begin, total).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(begin), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(text)))


def _keep_frequent(size: int, bitmap: Callable[[], np.ndarray]) -> Callable[[Batches], Batches]:
    """The stretches of each text in which every phrase of ``size`` words may be frequent."""
    def keep(batches: Batches) -> Batches:
        for batch in batches:
            for w, salt in _batch_words(batch):
                hashes, inside = _runs(w, size, salt)
                place = np.flatnonzero(inside)
                place = place[marked(bitmap(), hashes[place])]
                if not len(place):
                    continue
                owner = np.searchsorted(w.at, place, "right") - 1
                # A stretch goes on while the next word begins a phrase that stays, in the same piece.
                new = np.append(True, (np.diff(place) > 1) | (np.diff(owner) > 0))
                begins = np.flatnonzero(new)
                count = np.diff(np.append(begins, len(place)))
                text, stop = _text_of(w, place[begins], count + size - 1, np.full(len(begins), 10, np.uint8))
                rows, first = np.unique(owner[begins], return_index=True)
                yield pa.record_batch({
                    "lang": batch.column("lang").take(pa.array(w.first + rows)),
                    "text": _strings(text, np.append(0, stop)[first], len(text)).cast(pa.string())})
    return keep


def _phrases(size: int) -> Callable[[Batches], Batches]:
    """Count the phrases of ``size`` words by their text, first within each part of a batch."""
    def count(batches: Batches) -> Batches:
        for batch in batches:
            for w, salt in _batch_words(batch):
                hashes, inside = _runs(w, size, salt)
                place = np.flatnonzero(inside)
                _, first, n = np.unique(hashes[place], return_index=True, return_counts=True)
                if not len(first):
                    continue
                place = place[first]
                text, stop = _text_of(w, place, np.full(len(place), size), np.full(len(place), 32, np.uint8))
                phrase = _strings(text, np.append(0, stop[:-1]), len(text))
                owner = np.searchsorted(w.at, place, "right") - 1
                yield pa.record_batch({"lang": batch.column("lang").take(pa.array(w.first + owner)),
                                       "phrase": phrase.cast(pa.string()), "n": n})
    return count


def _exact_counts(places: DataFrame, size: int) -> DataFrame:
    """(lang, phrase, n) for every phrase of ``size`` words in a table of texts."""
    return places.mapInArrow(_phrases(size), "lang string, phrase string, n long").groupBy("lang", "phrase").agg(
        F.sum("n").alias("n")).withColumn("phrase", F.rtrim("phrase"))


def frequent_phrases(documents: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """All words with their counts, and all phrases of 2 to ``longest`` words that occur ``least`` times.

    Both have lang, phrase, n; phrases have their number of words as ``size``.
    """
    spark = documents.sparkSession
    places = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    single = stored(_exact_counts(places, 1), "words")
    total = single.agg(F.sum("n")).first()[0] or 0
    found = []
    for size in range(2, longest + 1):
        tasks = max(1, -(-total // GROUPS_PER_TASK))
        groups = places.mapInArrow(_group_hashes(size), "group long, n int").repartition(tasks, "group").groupBy(
            "group").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        bitmap = spark.sparkContext.broadcast(key_bitmap(groups, "group"))
        places = stored(places.mapInArrow(_keep_frequent(size, lambda b=bitmap: b.value), "lang string, text string"),
                        f"places-{size}")
        counted = stored(_exact_counts(places, size).where(F.col("n") >= least), f"phrases-{size}")
        found.append(counted.withColumn("size", F.lit(size)))
        total = counted.agg(F.sum("n")).first()[0] or 0
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.unionByName(more)
    return single, phrases


def _part(first: Column | int, size: Column) -> Column:
    return F.array_join(F.slice("words", first, size), " ")


def collocations(documents: DataFrame, longest: int = 5, least: int = 100, inside_percent: int = 100,
                 most: int = 2000) -> DataFrame:
    """The phrases of each language whose words attract each other most.

    Texts are put in lower case (A-Z), cut into pieces at ``. , ; : ! ?`` and line
    ends, and the pieces into words at spaces and tabs. Phrases have 2 to
    ``longest`` words and occur ``least`` times (``a``) within pieces. Cut after any
    word, a phrase has parts that occur l and r times, and its score is
    floor(1000 * a * n / (l * r)) with n words in all; the cut with the lowest score
    counts, on ties the earliest. A phrase is left out if a longer one holds it and
    is at least ``inside_percent`` of a hundred as frequent.

    Returns the first ``most`` of each language by score, then a, then the phrase:
    lang, rank, phrase, a, l, r, n, score. A null language is ``und``, null texts
    are empty, repeated documents count again, and an empty table gives no rows.
    Only text and lang are read. Counts and scores are exact.
    """
    single, phrases = frequent_phrases(documents, longest, least)
    totals = single.groupBy("lang").agg(F.sum("n").alias("n"))
    known = stored(single.where(F.col("n") >= least).select("lang", "phrase", F.col("n").alias("count")).unionByName(
        phrases.select("lang", "phrase", F.col("n").alias("count"))), "known")
    candidates = phrases.select("lang", "phrase", F.col("n").alias("a"), "size", F.split("phrase", " ").alias("words"))

    cut = F.col("cut")
    halves = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "cut", _part(1, cut).alias("left"), _part(cut + 1, F.col("size") - cut).alias("right"))
    scored = (halves
              .join(known.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l")), ["lang", "left"])
              .join(known.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r")), ["lang", "right"])
              .join(totals, "lang")
              .withColumn("score", F.expr(
                  "(1000BD * cast(a as decimal(17,0)) * cast(n as decimal(17,0))) div "
                  "(cast(l as decimal(17,0)) * cast(r as decimal(17,0)))"))
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")))

    size, start = F.col("part_size"), F.col("start")
    inner = (candidates.where("size > 2")
             .withColumn("part_size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
             .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - size + 1)))
             .groupBy("lang", _part(start, size).alias("phrase")).agg(F.max("a").alias("longer")))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * inside_percent))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most).select(
        "lang", "rank", "phrase", "a", "best.l", "best.r", "n", "best.score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language in the corpus."""
    return collocations(table(spark, tables_dir, "documents"))
