"""Pack tokenised documents into fixed-length training sequences by concatenating and cutting.

First pass: every task tokenises its documents, notes where each begins among the task's own
tokens, and writes them.  The tasks' totals, summed in order, say where each task begins in
the whole corpus.  Second pass: every document knows its place in the one long token stream,
which is cut every ``sequence_length`` tokens; a document that crosses a border becomes
several pieces.  Only the last sequence can need padding.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer, pre_tokenizers

from keyfeed.llm.words import find_words, slices
from keyfeed.session import prefer_small_batches, stage

END_OF_TEXT = 1
KEPT_WORDS = 1_000_000
# Bytes of text between two additions to the known words, which are sorted anew each time.
LEARN_BYTES = 1 << 20
# Letters up to U+00FF, then punctuation without apostrophes.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)\Z")


class WordTokenizer:
    """Tokenises each new word once and looks all words up by their hash.

    For a vocabulary that drops white space, lower-cases and never joins words across white
    space, this gives the ids of the whole text, several times faster.
    """

    def __init__(self, definition: str):
        self.full = Tokenizer.from_str(definition)
        model = self.full.model
        # Words of plain letters need none of the tokenizer's patterns, only its merges.
        self.letters = Tokenizer(model)
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.ends_word = np.zeros(self.full.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.full.get_vocab().items() if token.endswith(model.end_of_word_suffix)]] = True
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # of the known words, ascending
        self.first, self.size = np.zeros(0, np.int32), np.zeros(0, np.int32)  # where each word's ids lie
        self.ids = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the bounds of each text in them.  Null texts have none."""
        words = find_words(texts)
        distinct, example, back = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.hashes) + len(distinct) > KEPT_WORDS:
            self.forget()
        new = ~np.isin(distinct, self.hashes, assume_unique=True)
        if new.any():
            raw = words.data.tobytes()
            at = example[new]
            self._learn(distinct[new], [raw[a:b].decode() for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())])
        row = np.searchsorted(self.hashes, distinct)
        ids, bounds = gather(self.ids, self.first[row][back], self.size[row][back])
        return ids, bounds[words.first]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Tokenise new words: those of plain letters and punctuation as two runs, others whole."""
        number = {"": 0}  # of every distinct run
        runs, other = [], []
        for k, word in enumerate(words):
            plain = PLAIN_WORD.match(word)
            if plain:
                runs.append(number.setdefault(plain[1].lower(), len(number)))
                runs.append(number.setdefault(plain[2], len(number)))
            else:
                other.append(k)
                runs.extend((0, 0))
        distinct = list(number)[1:]
        lists = self.letters.encode_batch_fast([" ".join(distinct[i:i + 200]) for i in range(0, len(distinct), 200)], add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in lists), np.int32)
        bounds = np.concatenate([[0, 0], np.flatnonzero(self.ends_word[ids]) + 1])
        whole = [np.array(e.ids, np.int32) for e in self.full.encode_batch_fast([words[k] for k in other], add_special_tokens=False)]
        # Runs of the other words follow those of the plain ones.
        ids = np.concatenate([ids, *whole])
        bounds = np.concatenate([bounds, bounds[-1] + np.cumsum([len(x) for x in whole], dtype=np.int64)])
        runs = np.array(runs, np.int64)
        runs[2 * np.array(other, np.int64)] = np.arange(len(other)) + len(number)
        size = bounds[runs + 1] - bounds[runs]
        size[runs == 0] = 0
        new, _ = gather(ids, bounds[runs], size)
        size = size.reshape(-1, 2).sum(axis=1)
        first = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, new])
        hashes = np.concatenate([self.hashes, hashes])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.first = np.concatenate([self.first, first.astype(np.int32)])[order]
        self.size = np.concatenate([self.size, size.astype(np.int32)])[order]


def gather(values: np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of ``values`` that begin at ``first``, one after another, and their bounds."""
    ends = np.cumsum(size, dtype=np.int64)
    places = np.repeat(first - (ends - size), size) + np.arange(int(ends[-1]) if len(ends) else 0)
    return values[places], np.concatenate([[0], ends])


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this process, which keeps its words from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(definition)


def tokenize(docs: DataFrame, definition: str) -> DataFrame:
    """doc_id, the task that read the document, its place among the task's tokens, and its ids.

    ``definition`` is the JSON text of a tokenizer whose words end at white space.  An end
    id follows each document, so a null or empty text has that id alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task, start = word_tokenizer(definition), TaskContext.get().partitionId(), 0
        for batch in batches:
            for a, b in slices(batch.column("text"), LEARN_BYTES):
                part = batch.slice(a, b - a)
                ids, bounds = tokenizer.encode(part.column("text"))
                ids = np.insert(ids, bounds[1:], END_OF_TEXT)
                bounds = bounds + np.arange(len(bounds))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.full(len(part), task), pa.int32()), pa.array(start + bounds[:-1], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))],
                    names=["doc_id", "task", "start_in_task", "ids"])
                start += int(bounds[-1])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, task int, start_in_task long, ids array<int>")


def place(tokenized: DataFrame) -> DataFrame:
    """Add ``position``: where each document begins in the token stream of the whole corpus."""
    totals = tokenized.groupBy("task").agg(F.sum(F.size("ids").cast("long")).alias("_tokens"))
    before = F.sum("_tokens").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    bases = totals.select("task", F.coalesce(before, F.lit(0)).alias("_base"))
    # One row for each task of the first pass: the scheduler holds far more on each of them.
    return (tokenized.join(F.broadcast(bases), "task")
            .withColumn("position", F.col("_base") + F.col("start_in_task")).drop("_base"))


def cut(placed: DataFrame, sequence_length: int) -> DataFrame:
    """One row for each piece of a document that lies in one sequence, with its token ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            ids, position = batch.column("ids"), batch.column("position").to_numpy()
            bounds, values = ids.offsets.to_numpy(), ids.values.to_numpy()
            size = np.diff(bounds)
            first, last = position // sequence_length, (position + size - 1) // sequence_length
            pieces = last - first + 1
            doc = np.repeat(np.arange(len(size)), pieces)
            sequence = np.repeat(first - np.concatenate([[0], np.cumsum(pieces)[:-1]]), pieces) + np.arange(len(doc))
            begin = np.maximum(sequence * sequence_length, position[doc])
            length = np.minimum((sequence + 1) * sequence_length, position[doc] + size[doc]) - begin
            start = begin - position[doc]
            at = bounds[doc] + start
            sums = [zlib.crc32(values[a:a + n].astype("<u4").tobytes()) for a, n in zip(at, length)]
            # Pieces follow each other without gaps, so the batch's ids serve as they are.
            tokens = pa.ListArray.from_arrays(pa.array(np.append(at, bounds[-1]) - bounds[0], pa.int32()), pa.array(values[bounds[0]:bounds[-1]]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), *(pa.array(x, pa.int64()) for x in (
                    start, length, np.array(sums, np.int64), size[doc], sequence, begin % sequence_length)), tokens],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])

    return placed.select("doc_id", "position", "ids").mapInArrow(
        run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>")


def pack(docs: DataFrame, definition: str, sequence_length: int = 2048) -> DataFrame:
    """Pack all documents; returns the pieces with their token ids.

    Every row of ``docs`` is packed, repeated ones too.  Null and empty texts take up their
    end id alone; no documents give no pieces.
    """
    prefer_small_batches(docs.sparkSession)
    return cut(place(stage(tokenize(docs, definition), "tokenized")), sequence_length)


def read_definition(tokenizer_dir: str | None = None) -> str:
    """The tokenizer's JSON text, from a folder that defaults to $TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def pack_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; one row per piece.

    Returns doc_id, start (the document's tokens before the piece), length, ids_crc32 (of the
    ids as little-endian 32-bit numbers), doc_tokens, sequence_id and offset (in the sequence).
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack(docs, read_definition(tokenizer_dir)).drop("ids")
