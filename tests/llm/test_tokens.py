"""Token ids, packing, the token store and piece counts against the tokenizers library."""

import itertools
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from churnlens.llm import packing, token_counts, token_store
from churnlens.llm.bpe import PieceEncoder
from churnlens.llm.storage import shared_folder

SCHEMA = "doc_id long, text string, start string"     # ``start`` is also a name in the results


@pytest.fixture(scope="module")
def tokens(bpe_file):
    return PieceEncoder(bpe_file)


@pytest.fixture(scope="module")
def documents(spark, odd_texts):
    rows = [(n, t, "other") for n, t in enumerate(odd_texts)] + [(None, "no id", None), (3, "again and again", None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def expected_ids(tokens, text, end_id):
    return [*tokens.tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text(st.one_of(st.sampled_from("'stmdrevl  \n\t.,!a1é"), st.characters(codec="utf-8")))))
def test_ids_equal_the_library(tokens, texts):
    found = [ids.tolist() for ids in tokens.encode(texts)]
    assert found == [tokens.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_forgotten_pieces_are_learned_again(bpe_file, odd_texts):
    small = PieceEncoder(bpe_file, max_pieces=5)
    texts = [t or "" for t in odd_texts] * 2
    for text in texts:
        assert next(small.encode([text])).tolist() == small.tokenizer.encode(text, add_special_tokens=False).ids


def test_cuts_cost_the_least():
    rng = random.Random(1)
    for _ in range(200):
        places = [0, *itertools.accumulate(rng.choices(range(1, 5), k=rng.randint(1, 8)))]
        penalty = [0.0, *[float(rng.randint(0, 6)) for _ in places[1:]]]
        window = 5

        def cost(cuts):
            lengths = [b - a for a, b in itertools.pairwise(cuts)]
            if max(lengths) > window:
                return float("inf")
            return sum(window - x for x in lengths) + sum(penalty[places.index(c)] for c in cuts)

        inner = places[1:-1]
        best = min(cost([0, *chosen, places[-1]]) for size in range(len(inner) + 1)
                   for chosen in itertools.combinations(inner, size))
        assert cost(packing.best_cuts(np.array(places), np.array(penalty), window).tolist()) == best


def test_packed_pieces_hold_every_id_once(documents, tokens, bpe_file, monkeypatch):
    pieces = packing.pack_documents(documents, bpe_file, window=64).collect()
    by_sequence = {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in by_sequence.values():
        parts.sort()
        assert [o for o, _ in parts] == [0, *itertools.accumulate(n for _, n in parts)][:-1]
        assert sum(n for _, n in parts) <= 64
    whole = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id is None, p.doc_id, p.doc_tokens, p.start)):
        whole.setdefault((p.doc_id, p.doc_tokens), []).append(p)
    texts = {}
    for row in documents.collect():
        ids = expected_ids(tokens, row.text, 1)
        texts[row.doc_id, len(ids)] = ids
    assert set(whole) == set(texts)
    for key, parts in whole.items():
        assert b"".join(p.ids for p in parts) == np.array(texts[key], "<u4").tobytes()
        assert [p.start for p in parts] == [0, *itertools.accumulate(p.length for p in parts)][:-1]


def test_blocks_join_without_gaps(tokens):
    packer = packing.Packer(tokens, window=32, end_id=1)
    out = []
    for name, size in enumerate([5, 100, 0, 31, 64, 7]):
        packer.add(name, np.arange(size, dtype=np.uint32))
        out.append(packer.cut(last=False))
    out.append(packer.cut(last=True))
    ids = np.concatenate([o["ids"] for o in out if o])
    assert ids.tolist() == [i for size in [5, 100, 0, 31, 64, 7] for i in [*range(size), 1]]


def test_little_padding(spark, bpe_file):
    rows = [(n, "A short sentence of some words. " * (1 + n % 40)) for n in range(400)]
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), bpe_file)
    total, sequences = pieces.agg({"length": "sum", "sequence_id": "max"}).first()
    count = pieces.select("sequence_id").distinct().count()
    assert total > 0.97 * 2048 * (count - 1)


def test_store_returns_every_document(spark, documents, tokens, bpe_file):
    path = shared_folder(spark, "store")
    token_store.write_token_store(documents, path, bpe_file, end_id=0)
    found = token_store.read_token_store(spark, path).collect()
    found.sort(key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r.doc_id for r in documents.collect()),
                                               key=lambda i: (i is not None, i))
    assert [r.start for r in found] == [0, *itertools.accumulate(r.n_tokens for r in found)][:-1]
    wanted = sorted(zlib.crc32(np.array(expected_ids(tokens, r.text, 0), "<u4").tobytes())
                    for r in documents.collect())
    assert sorted(zlib.crc32(r.ids) for r in found) == wanted
    one = token_store.read_document(spark, path, 4).collect()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in one] == [expected_ids(tokens, "a", 0)]


def test_empty_tables_give_no_rows(spark, bpe_file):
    empty = spark.createDataFrame([], SCHEMA)
    path = shared_folder(spark, "store")
    token_store.write_token_store(empty, path, bpe_file)
    assert token_store.read_token_store(spark, path).count() == 0
    assert packing.pack_documents(empty, bpe_file).count() == 0


def test_piece_counts_equal_the_unigram_model(spark, odd_texts):
    """Ties included: many pieces of this vocabulary, made up for the test, have equal scores."""
    from tokenizers import Tokenizer, models, pre_tokenizers

    letters = ["".join(p) for size in (1, 2, 3) for p in itertools.product("ab▁", repeat=size)
               if "▁" not in p[1:]]
    vocabulary = [("<unk>", 0.0), *[(w, -1.0 * len(w)) for w in letters],
                  *[(f"<0x{b:02X}>", -9.0) for b in range(256)]]
    model = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    model.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    counts = token_counts.WordCounts(vocabulary)
    rng = random.Random(2)
    texts = ["".join(rng.choices("aabb é日", k=rng.randint(0, 12))) for _ in range(2000)]
    for text in [*texts, *[t or "" for t in odd_texts]]:
        assert counts.count(text) == len(model.encode(text, add_special_tokens=False).ids), repr(text)
