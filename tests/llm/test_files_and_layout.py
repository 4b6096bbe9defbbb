"""Operators that write files or place rows: exact round trips."""

import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wavemark.llm import archives, packing, sharding, token_files
from wavemark.llm.tokens import Encoder, tokenizer_text

ODD_TEXTS = ["", " ", "a  b", " a ", "a \n b", "a\nb", "it's  'll", "É  Ｆ g　 h", "\x1c a", "ΑΣ.", "x, y!", "日本 語"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_encode_like_whole_texts(name):
    definition = tokenizer_text(name)
    encode, whole = Encoder(definition), Tokenizer.from_str(definition)
    for text in ODD_TEXTS:
        assert np.frombuffer(encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_token_files_give_every_document_back(docs, nothing, scratch):
    definition = tokenizer_text("word_bpe_49k.json")
    encode, end = Encoder(definition), np.array([1], "<u4").tobytes()
    want = defaultdict(bytes)
    for r in sorted((r for r in docs.collect() if r.doc_id is not None), key=lambda r: r.doc_id):
        want[r.doc_id] += encode(r.text or "") + end
    directory = token_files.write_tokens(docs, scratch, definition, end_id=1)
    keys = docs.select(F.col("doc_id").alias("key")).where("key IS NOT NULL").distinct()
    missing = docs.sparkSession.createDataFrame([(1,), (-5,), (10**9,)], "key long")
    got = {r.key: r for r in token_files.read_tokens(keys.union(missing), directory, scratch).collect()}
    start = 0
    for key, ids in want.items():
        assert (got[key].start, bytes(got[key].ids)) == (start, ids)
        start += len(ids) // 4
    assert len(got) == len(want)
    empty = token_files.write_tokens(nothing, scratch + "/none", definition, end_id=1)
    assert token_files.read_tokens(keys, empty, scratch + "/none").count() == 0


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(1).integers(0, 2**62, 5000).astype(np.uint64)
    found, _ = token_files.PerfectHash.load(token_files.PerfectHash.build(keys).dump())
    assert sorted(found(keys)) == list(range(len(keys)))


def test_archives_round_trip(spark, scratch):
    page = "<p>" + "made-up page " * 20
    rows = [(4, "http://a/ b", page), (2, None, page), (9, "u", page), (5, "u", "small"), (6, "u", "small"),
            (7, "u", None), (9, "u", page), (None, "u", "é\r\n\r\nWARC/1.1\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    names = archives.normalise(archives.write_pages(pages, scratch), scratch)
    got = archives.read_pages(names, scratch).collect()
    assert Counter((r.page_id, r.payload_digest) for r in got) == Counter(
        (i, hashlib.sha256((h or "").encode()).hexdigest()) for i, _, h in rows)
    assert Counter((r.page_id, r.refers_to) for r in got if r.record_type == "revisit") == {(4, 2): 1, (9, 2): 2}
    none = archives.write_pages(pages.limit(0), scratch + "/none")
    assert archives.read_pages(archives.normalise(none, scratch + "/none"), scratch + "/none").count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 64, 1000])
def test_permutation_and_its_inverse(size):
    shuffle = sharding.Permutation(size, seed=5)
    places = shuffle(np.arange(size))
    assert sorted(places) == list(range(size)) and (shuffle.inverse(places) == np.arange(size)).all()


def test_shards_have_no_gaps_and_differ_by_one(docs, nothing):
    slots = defaultdict(list)
    for r in sharding.sharded(docs, 4, ["doc_id"]).collect():
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.sharded(nothing, 4, ["doc_id"]).count() == 0


def test_packed_sequences_hold_all_ids(docs, nothing):
    definition = tokenizer_text("byte_bpe_50k.json")
    encode, end = Encoder(definition), np.array([2], "<u4").tobytes()
    rows = packing.pack(packing.cut(docs, definition, 2, length=100), length=100).collect()
    texts = {r.doc_id: encode(r.text or "") + end for r in docs.collect()}
    sequences, sizes = defaultdict(list), Counter()
    for r in rows:
        ids = texts[r.doc_id][4 * r.start:4 * (r.start + r.length)]
        assert zlib.crc32(ids) == r.ids_crc32 and (r.length == 100 or r.piece == 0)
        sequences[r.sequence_id].append((r.offset, r.length))
        sizes[r.doc_id] += r.length
    copies = Counter(r.doc_id for r in docs.collect())
    assert sizes == {k: copies[k] * len(ids) // 4 for k, ids in texts.items()}
    for parts in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))])
        assert [a for a, _ in sorted(parts)] == list(ends[:-1]) and ends[-1] <= 100
    assert len(sequences) <= sum(sizes.values()) / 100 * 1.1 + 1
    assert packing.pack(packing.cut(nothing, definition, 2)).count() == 0


def test_ids_take_four_bytes_where_two_do_not_hold_them():
    from wavemark.llm.token_files import id_bytes

    definition = tokenizer_text("word_bpe_49k.json")
    assert id_bytes(definition, 1) == 2 and id_bytes(definition, 70_000) == 4
