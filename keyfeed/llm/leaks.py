"""Find benchmark items in training documents, so that models are not tested on what they read.

Only windows of an item's length can match the item, and only where a document shares five
consecutive words with it.  These windows and all items get a SimHash fingerprint.  Two
fingerprints that differ in at most ``RADIUS`` bits agree in at least one of ``RADIUS + 1``
blocks, so a join on the blocks finds all such pairs.  Each pair is then verified on its
shingles, weighted by how often they occur.

Everything here is Spark SQL; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfeed.session import stage

SHINGLE = 5
# Similarity asked for, as a fraction: 3/4.
PART, WHOLE = 3, 4
# Fingerprints of 32 blocks with 4 bits each.  At a similarity of 3/4 some 22 of the 128 bits differ.
RADIUS, BLOCK_BITS = 31, 4
# Up to so many benchmark shingles (16 bytes each) are sent to all executors; more are shuffled.
MOST_BROADCAST_ROWS = 2_000_000


def words_of(text: Column) -> Column:
    """Lower-cased words between white space; an empty array for a null or blank text."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def shingles_of(words: Column) -> Column:
    """A hash of every five consecutive words, in order."""
    starts = F.when(F.size(words) >= SHINGLE, F.sequence(F.lit(1), F.size(words) - (SHINGLE - 1))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, SHINGLE)))


def with_fingerprint(df: DataFrame, words: str, name: str) -> DataFrame:
    """Add the SimHash of a word list, as an array of blocks: each bit is what most words' hashes have."""
    places = F.sequence(F.lit(0), F.lit(64 - BLOCK_BITS), F.lit(BLOCK_BITS))

    def blocks(hashes: str) -> Column:
        def bit(place: Column) -> Column:
            ones = F.aggregate(hashes, F.lit(0), lambda total, h: total + F.getbit(h, place).cast("int"))
            return (ones * 2 > F.size(hashes)).cast("int")

        return F.transform(places, lambda p: sum((bit(p + k) * (1 << k) for k in range(1, BLOCK_BITS)), bit(p)))

    return (df.withColumns({"_one": F.transform(words, lambda w: F.xxhash64(w)), "_two": F.transform(words, lambda w: F.xxhash64(w, F.lit(1)))})
            .withColumn(name, F.concat(blocks("_one"), blocks("_two"))).drop("_one", "_two"))


def distance(a: str, b: str) -> Column:
    """The number of bits in which two fingerprints differ."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)


def similarity(a: str, b: str) -> Column:
    """Weighted Jaccard similarity of two shingle lists; a shingle weighs as often as it occurs."""
    def times(column: str, shingle: Column) -> Column:
        return F.size(F.filter(column, lambda x: x == shingle))

    common = F.aggregate(F.array_distinct(a), F.lit(0), lambda total, s: total + F.least(times(a, s), times(b, s)))
    return common / (F.size(a) + F.size(b) - common)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, start, n_words, similarity) for each benchmark item in each document.

    ``start`` and ``n_words`` tell the most similar window, counted in words.  Items of fewer
    than five words are too short to be told from ordinary text and match nothing, as do null
    and empty texts.  Documents without an id are left out.
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("item")).where(F.size("item") >= SHINGLE)
    items = stage(items.withColumns({"length": F.size("item"), "shingles": shingles_of(F.col("item"))}), "items")
    anchors = items.select("length", F.posexplode("shingles").alias("at", "shingle")).distinct()
    if anchors.limit(MOST_BROADCAST_ROWS + 1).count() <= MOST_BROADCAST_ROWS:
        anchors = F.broadcast(anchors)

    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", words_of(F.col("text")).alias("words"))
    hits = texts.select("doc_id", "words", F.posexplode(shingles_of(F.col("words"))).alias("place", "shingle")).join(anchors, "shingle")
    start = F.greatest(F.lit(0), F.least(F.col("place") - F.col("at"), F.size("words") - F.col("length")))
    windows = stage(hits.withColumn("start", start).select("doc_id", "start", "length", F.slice("words", F.col("start") + 1, F.col("length")).alias("window"))
                    .dropDuplicates(["doc_id", "start", "length"]), "windows")

    # A passage that many documents have is compared once.
    passages = with_fingerprint(windows.select("length", "window").distinct(), "window", "print")
    passages = passages.select("*", F.posexplode("print").alias("block", "value"))
    prints = with_fingerprint(items, "item", "item_print").select("item_id", "length", "shingles", "item_print")
    prints = prints.select("*", F.posexplode("item_print").alias("block", "value"))
    near = (passages.join(prints, ["length", "block", "value"]).where(distance("print", "item_print") <= RADIUS)
            .dropDuplicates(["length", "window", "item_id"]))
    alike = near.withColumn("found", shingles_of(F.col("window"))).withColumn("similarity", similarity("shingles", "found"))
    alike = alike.where(F.col("similarity") >= PART / WHOLE).select("length", "window", "item_id", "similarity")
    best = F.max_by(F.struct("start", F.size("window").alias("n_words"), "similarity"), F.struct("similarity", -F.col("start")))
    return windows.join(alike, ["length", "window"]).groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that each document contains; see ``find_leaks``."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that contain a benchmark item.  Rows with a null id stay."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
