"""Token ids against a public tokenizer library, round trips, and packing."""

from __future__ import annotations

import os

import numpy as np
import tiktoken
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recordflow.llm.bytebpe import encoder
from recordflow.llm.packing import cut_documents, first_fit_decreasing, pack_pieces
from recordflow.llm.tokens import decode_documents, encode_documents, read_ranks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = read_ranks()
LIBRARY = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=encoder(RANKS).ranks, special_tokens={})
PARTS = ["'", "s", "t", "re", "ll", "é", "ñ", " ", "  ", "\n", "\t", " ", "　", "1", "²", "$", "😀", "the", "x" * 50, "=" * 70, "<|endoftext|>"]


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(), st.lists(st.sampled_from(PARTS)).map("".join)))
def test_ids_equal_the_library(text):
    assert encoder(RANKS).encode(text).tolist() == LIBRARY.encode_ordinary(text)


def test_round_trip_by_offsets(spark):
    texts = ["It's a  test.\n\n", "", None, "ß" * 50_000, "a " * 300_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    tokens = encode_documents(rows, RANKS)
    for row in tokens.collect():
        size, ends = len((texts[row["doc_id"]] or "").encode()), np.frombuffer(row["token_ends"], "<u4")
        assert len(ends) == row["n_tokens"] and (ends[-1] == size if size else not len(ends))
    assert {r["doc_id"]: bytes(r["decoded"]) for r in decode_documents(tokens, RANKS).collect()} == {i: (t or "").encode() for i, t in enumerate(texts)}
    in_one_pass = encode_documents(rows, RANKS, decoded=True)
    assert sorted(map(tuple, in_one_pass.collect())) == sorted(map(tuple, decode_documents(tokens, RANKS).collect()))
    # Tokens 2 to 4 of the first text, without the ones before them.
    run = tokens.where("doc_id = 0").select(*(F.substring(c, 5, 12).alias(c) for c in ("token_ids", "token_ends")))
    assert bytes(decode_documents(run, RANKS).first()["decoded"]) == b"'s a "
    assert decode_documents(tokens.select("token_ids", F.lit(None).cast("binary").alias("token_ends")), RANKS).first()["decoded"] is None


def test_first_fit_decreasing_equals_a_plain_search():
    lengths = np.random.default_rng(1).integers(1, 101, 300)
    bins, offsets = first_fit_decreasing(lengths, 100)
    room: list[int] = []
    for k in sorted(range(300), key=lambda i: -lengths[i]):
        at = next((i for i, r in enumerate(room) if r >= lengths[k]), len(room))
        room += [100] * (at == len(room))
        assert (bins[k], offsets[k]) == (at, 100 - room[at])
        room[at] -= lengths[k]


def test_every_id_lies_in_one_piece(spark):
    texts = ["short", None, "", "many words here " * 3000, "short"]
    rows = spark.createDataFrame([(min(i, 3), t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    pieces = pack_pieces(cut_documents(rows, RANKS, with_ids=True)).toPandas()
    public = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = sorted(public.encode(t or "", add_special_tokens=False).ids + [1] for t in texts)
    whole, stream = [], []
    for row in pieces.sort_values(["doc_id", "start"]).itertuples():
        stream += np.frombuffer(row.ids, "<u4").tolist()
    for ids in want:
        whole += ids
    assert sorted(stream) == sorted(whole)
    for _, part in pieces.sort_values("offset").groupby("sequence_id"):
        assert part["offset"].tolist() == [0, *part["length"].cumsum().tolist()[:-1]] and part["length"].sum() <= 2048
    assert pack_pieces(cut_documents(rows.limit(0), RANKS)).count() == 0
