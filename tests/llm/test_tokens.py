"""Piece encoding and token alignment against the tokenizer libraries, on texts made up for the tests."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from keyfeed.llm import alignment, pieces

PARTS = ["a", "b", "e", "t", "h", "th", "the", " ", "  ", "▁", "\n", "\t", "é", "ß", "日", "本", "€", "𝄞", " ", "　", "\u0085", "\0",
         "<s>", "<unk>", "<0x41>", "<|endoftext|>", "0", "12", ".", "'s", "A", "ing", "한", "�", "\x1c"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    found = [None, "", " ", "  ", "▁", "a", " a", "a ", "\n", " \n a", "a ▁ b", "a" * 500, " " * 300, "the" * 100, "the" * 100]
    found += ["".join(rng.choices(PARTS, k=rng.randrange(1, 40))) for _ in range(4000)]
    found += ["".join(rng.choices(PARTS[:7], k=rng.randrange(60, 400))) for _ in range(50)]
    return found + [" ".join(rng.choices(["ab", "the", "thing", "1.2", "à", "\n"], k=400_000))]  # longer than one part


@pytest.fixture(scope="module")
def folder(tmp_path_factory, texts):
    """A folder with the texts as documents, one of them without an id."""
    path = tmp_path_factory.mktemp("tokens")
    table = pa.table({"doc_id": pa.array([None if i == 7 else i for i in range(len(texts))], pa.int64()), "text": texts, "ids": ["clash"] * len(texts)})
    pq.write_table(table, f"{path}/documents.parquet", row_group_size=1500)
    return str(path)


def test_pieces_equal_the_library(spark, folder, texts):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    library = pieces.PieceModel(pieces.read_model()).library
    want = library.encode([t or "" for t in texts])
    got = {r.doc_id: r for r in pieces.encode(docs, pieces.read_model()).collect()}
    assert len(got) == len(texts)
    for i, ids in enumerate(want):
        row = got[None if i == 7 else i]
        assert row.ids == ids and row.decoded == library.decode(ids)
    row = pieces.encode_documents(spark, folder).where("doc_id = 20").first()
    assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
        len(want[20]), hashlib.sha256(",".join(map(str, want[20])).encode()).hexdigest(), hashlib.sha256(library.decode(want[20]).encode()).hexdigest())
    assert pieces.encode(docs.limit(0), pieces.read_model()).count() == 0


def test_any_ids_decode_as_in_the_library():
    encoder, rng = pieces.PieceEncoder(pieces.read_model()), random.Random(3)
    lists = [[rng.choice([rng.randrange(3, 32_000), rng.randrange(3, 260), 0]) for _ in range(rng.randrange(7))] for _ in range(3000)]
    lists += [[1, *ids] for ids in lists[:100]]
    bounds = np.cumsum([0] + [len(ids) for ids in lists])
    assert encoder.decode(np.array([i for ids in lists for i in ids]), bounds) == [encoder.model.library.decode(ids) for ids in lists]


def test_alignment_equals_a_plain_version(spark, folder, texts):
    definition = alignment.read_definition()
    a, b = Tokenizer.from_str(definition), pieces.PieceModel(pieces.read_model())
    a.encode_special_tokens = True
    bytes_a = alignment.token_bytes(a)
    want, links = {}, {}
    for i, text in enumerate(texts):
        raw = (" " + (text or "")).encode()
        ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids
        ids_b = b.library.encode(text or "")
        if not text or b"".join(b.bytes[x] for x in ids_b) != raw:
            ids_a, ids_b = [], []
        ends_a, ends_b = np.cumsum([len(bytes_a[x]) for x in ids_a]).tolist(), np.cumsum([len(b.bytes[x]) for x in ids_b]).tolist()
        place = {end: k for k, end in enumerate(ends_b)}
        groups, own, i_a, i_b = [], [], 0, 0
        for k, end in enumerate(ends_a):
            if end in place:
                groups.append(",".join(map(str, ids_a[i_a:k + 1])) + "|" + ",".join(map(str, ids_b[i_b:place[end] + 1])))
                own.append((ids_a[k], ids_b[place[end]]))
                i_a, i_b = k + 1, place[end] + 1
        links[i] = own
        want[i] = (len(ids_a), len(ids_b), len(groups), len(own), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
    counts = Counter(pair for own in links.values() for pair in own)
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    got = {r.doc_id: r for r in alignment.align_documents(spark, folder).collect()}
    assert len(got) == len(texts)
    for i, own in links.items():
        r = got[None if i == 7 else i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256) == want[i]
        assert (r.n_best, r.count_sum) == (sum(counts[p] == most[p[1]] for p in own), sum(counts[p] for p in own))


def test_no_documents_have_no_alignment(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert alignment.align_documents(spark, str(tmp_path)).count() == 0
