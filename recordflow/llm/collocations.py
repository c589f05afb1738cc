"""Phrases whose words occur together far more often than apart, by dynamic itemset counting.

The corpus lies in shards that are scanned one after the other, in a circle.  Counting starts
with single words.  As soon as both parts of a longer phrase (without its last and without its
first word) have occurred often enough in what was scanned so far, the phrase itself is counted
from the next shard on.  So phrases of all lengths are counted in the same scans, each over one
full circle, after which its count is exact; rare ones are then dropped.  Texts are split into
words once: shards hold blocks of text as numbers of words.

Scans learn which phrases were frequent when from a table of fixed size, indexed by a hash.
Phrases that share a slot may start to be counted too early, which costs time and changes no
count: the slot of a phrase never changes once set, and a phrase starts no earlier than its parts,
so it still gets one full circle.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from recordflow.runtime import materialise, new_folder, released_tables, reliable_checkpoint

MOST_WORDS, OCCURRENCES, BEST = 5, 100, 2000
SHARDS = 3
SLOTS, NEVER = 1 << 23, 255
#: Bytes of text in a block, and the most blocks in a file, which a scan may read at once.
_AT_ONCE, _FILE_BLOCKS = 1 << 22, 16
#: All characters that end a piece of text become full stops.
_PIECES = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b"." * 9)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _longer(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word."""
    mixed = (phrase ^ (word >> np.uint64(7))) * _MIX
    return mixed ^ (mixed >> np.uint64(32))


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(SLOTS)).astype(np.int64)


def _pieces(text: bytes) -> Iterator[bytes]:
    """The text in parts that end where a piece does."""
    at = 0
    while at < len(text):
        stop = text.rfind(b".", at, at + _AT_ONCE) + 1 or text.find(b".", at + _AT_ONCE) + 1 or len(text)
        yield text[at:stop]
        at = stop


def _numbered(text: bytes) -> tuple[list[bytes], np.ndarray]:
    """Distinct words of a text, the full stop first, and which of them stands at each place."""
    tokens = text.replace(b".", b" . ").split()
    index: defaultdict[bytes, int] = defaultdict(itertools.count(1).__next__, {b".": 0})  # numbers each new word
    codes = np.fromiter(map(index.__getitem__, tokens), np.int32, len(tokens))
    return list(index), codes


def _count(text: bytes, seed: int, step: int, since: np.ndarray, shards: int, codes: np.ndarray | None = None) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Phrases of a text that are being counted in this step: phrase, step they started in, and occurrences.

    ``since`` tells for each slot from which step on its phrases count as frequent.  With the ``codes`` of
    :func:`_numbered`, ``text`` only lists the distinct words.
    """
    distinct, codes = _numbered(text) if codes is None else (text.split(), codes)
    words = pa.array(distinct, pa.binary()).cast(pa.string())
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in distinct), np.uint64, len(distinct))
    if step < shards:
        counts = np.bincount(codes, minlength=len(distinct))[1:]
        yield words[1:], np.zeros(len(counts), np.int8), counts
        yield pa.array([""]), np.zeros(1, np.int8), np.array([counts.sum()])  # all words
    when = since[_slots(hashes)]
    when[0] = NEVER  # no phrase holds a full stop
    when, found = when[codes], hashes[codes]  # of the phrase that begins at each token, for one length after the other
    for size in range(2, MOST_WORDS + 1):
        start = np.maximum(when[:-1], when[1:])
        at = np.flatnonzero(start <= step)
        if not len(at):
            break
        longer = _longer(found[at], hashes[codes[at + size - 1]])
        active = np.flatnonzero(start[at] > step - shards)
        if len(active):
            order = active[np.argsort(longer[active])]
            first = np.flatnonzero(np.r_[True, longer[order[1:]] != longer[order[:-1]]])
            begin = at[order[first]]
            parts = [words.take(pa.array(codes[begin + k])) for k in range(size)]
            yield pc.binary_join_element_wise(*parts, " "), start[begin].astype(np.int8), np.diff(np.r_[first, len(order)])
        when, found = np.full(len(start), NEVER, np.uint8), np.empty(len(start), np.uint64)
        # A phrase whose slot another one set is still unknown before its own parts are frequent.
        when[at], found[at] = np.maximum(since[_slots(longer)], start[at]), longer


def _blocks(docs: DataFrame, shards: int) -> DataFrame:
    """Blocks of text of one language, dealt out to shards: ``lang``, ``words``, ``codes`` and ``shard``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = itertools.count(TaskContext.get().partitionId())
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                texts = batch.column(1).filter(pc.equal(langs.indices, code))
                joined = b".".join(t.as_py().encode("utf-8", "replace").lower() for t in texts).translate(_PIECES)
                for part in _pieces(joined):
                    words, codes = _numbered(part)
                    yield pa.RecordBatch.from_arrays([pa.array([lang], pa.string()), pa.array([b" ".join(words)], pa.binary()), pa.array([codes.tobytes()], pa.binary()),
                                                      pa.array([next(turn) % shards], pa.int32())], ["lang", "words", "codes", "shard"])

    return docs.mapInArrow(run, "lang string, words binary, codes binary, shard int")


def _scan(blocks: DataFrame, step: int, since: np.ndarray, shards: int) -> DataFrame:
    """Counts of all active phrases in one shard: ``lang``, ``phrase``, ``start`` and ``n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words, codes in zip(*batch.columns):
                lang, codes = lang.as_py(), np.frombuffer(codes.as_buffer(), np.int32)
                for phrases, start, n in _count(words.as_py(), _seed(lang), step, since, shards, codes):
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), phrases, pa.array(start), pa.array(n)], ["lang", "phrase", "start", "n"])

    return blocks.mapInArrow(run, "lang string, phrase string, start tinyint, n bigint")


def _seed(lang: str) -> int:
    return xxhash.xxh3_64_intdigest(lang)


def _new_slots(phrases: DataFrame) -> np.ndarray:
    """Slots of the phrases, gathered as bitmaps: never more than one bit for each slot."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = []
            for lang, phrase in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                hashes = np.array([xxhash.xxh3_64_intdigest(w, _seed(lang)) for w in phrase.encode().split(b" ")], np.uint64)
                found = hashes[:1]
                for k in range(1, len(hashes)):
                    found = _longer(found, hashes[k:k + 1])
                slots.append(int(_slots(found)[0]) + 1)  # bitmaps count from one
            yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int64())], ["slot"])

    maps = (phrases.select("lang", "phrase").mapInArrow(run, "slot bigint").groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    return np.concatenate([np.empty(0, np.int64)] + [np.flatnonzero(np.unpackbits(np.frombuffer(r["bits"], np.uint8), bitorder="little")) + (r["bucket"] - 1) * 32768 for r in maps])


def phrase_counts(docs: DataFrame, occurrences: int = OCCURRENCES, shards: int = SHARDS) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and exact ``n`` of all phrases with at least so many occurrences.

    ``docs`` has ``lang`` and ``text``.  The empty phrase of a language counts all its words.  The result lies in
    folders of :func:`new_folder`.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "shards")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    _blocks(texts, shards).write.option("maxRecordsPerFile", _FILE_BLOCKS).partitionBy("shard").parquet(folder)
    blocks = spark.read.schema("lang string, words binary, codes binary, shard int").parquet(folder)
    since = np.full(SLOTS, NEVER, np.uint8)
    last_new, complete, open_counts, held = 0, [], [], []
    for step in itertools.count():
        counts = _scan(blocks.where(F.col("shard") == step % shards).select("lang", "words", "codes"), step, since, shards)
        for part in open_counts:
            counts = counts.union(part)
        counts = materialise(counts.groupBy("lang", "phrase").agg(F.max("start").alias("start"), F.sum("n").alias("n")))
        ended, frequent = F.col("start") + shards <= step + 1, F.col("n") >= occurrences
        complete.append(counts.where(ended & (frequent | (F.col("phrase") == ""))))
        # Rare phrases wait for the last shard of their circle, where all their counts are added up.
        last, rare = F.col("start") + shards == step + 2, F.col("n") < occurrences // 10
        open_counts = [counts.where(~ended & (last | ~rare)), *(part.where(last) for part in held)]
        held = [counts.where(~ended & ~last & rare), *held][:max(shards - 2, 0)]
        slots = _new_slots(counts.where(frequent & (F.col("phrase") != "") & (F.size(F.split("phrase", " ")) < MOST_WORDS)))
        slots = slots[since[slots] == NEVER]
        since[slots] = step + 1
        last_new = step + 1 if len(slots) else last_new
        if step + 1 >= last_new + shards:
            break
    out = complete[0]
    for part in complete[1:]:
        out = out.union(part)
    return out.select("lang", "phrase", F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " "))).alias("words"), "n")


def collocations(docs: DataFrame, occurrences: int = OCCURRENCES, best: int = BEST, shards: int = SHARDS) -> DataFrame:
    """The ``best`` phrases of each language by how much more often they occur than their parts suggest.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those of the
    two parts it falls into most easily), ``n`` (all words of the language) and ``score``, which is
    1000 a n / (l r), rounded down.  A phrase has 2 to 5 words within one piece of text between
    punctuation marks; ASCII letters count as lower case.  A phrase that never occurs outside a
    longer one is left out.  A null language is ``und``, a null text is empty; repeated rows count
    each time.  Other columns do not pass through.
    """
    with released_tables(docs.sparkSession):
        counts = materialise(phrase_counts(docs, occurrences, shards))
        part = lambda name, n: counts.where("words > 0").select(F.col("lang"), F.col("phrase").alias(name), F.col("n").alias(n))
        longest = counts.where("words > 1").withColumnRenamed("n", "a")
        ends = F.explode(F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)")))
        around = longest.where("words > 2").select("lang", ends.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("within"))
        cuts = (longest.join(around, ["lang", "phrase"], "left").where("within is null or within < a")
                .withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
                .withColumn("first", F.expr("substring_index(phrase, ' ', cut)")).withColumn("rest", F.expr("substring_index(phrase, ' ', cut - words)"))
                .join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
                .join(counts.where("words = 0").select("lang", F.col("n").alias("all_words")), "lang"))
        whole = lambda name: f"cast({name} as decimal(18,0))"
        score = F.expr(f"(1000BD * {whole('a')} * {whole('all_words')}) div ({whole('l')} * {whole('r')})")
        lowest = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a", F.col("all_words").alias("n"))
                  .agg(F.min(F.struct("score", "cut", "l", "r")).alias("low")).select("lang", "phrase", "a", "low.l", "low.r", "n", "low.score"))
        order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = lowest.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= best)
        return reliable_checkpoint(ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language in all documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
