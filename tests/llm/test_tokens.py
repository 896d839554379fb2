"""Token files, token counts and pieces against the tokenizer libraries."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from trendlake.llm import piece_codec, token_counts, token_files, words

TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORD_FILE, BYTE_FILE, PIECE_FILE = (os.path.join(TOKENIZERS, f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"))

# Made up to hold what splitters get wrong.
ODD_TEXTS = [
    None, "", " ", "  ", " lead", "trail ", "a  b\n c \n\n  d ", "x<|endoftext|> y  <|endoftext|>", "it's we'll 12 34 x  　y\x1c z\x85 q",
    "A..B a., b... ΣΑΣ. İi <|ENDOFTEXT|>. We'LL _. x", "É. K K 3.14 a_b.c ²³.½", "́ a \r\n b" * 3, "日本語 テスト 😀😀", "x▁y ▁",
    "the " * 40_000, "a" * 20_000, "same text", "same text",
]


def _docs(spark, texts=ODD_TEXTS):
    rows = [(None if i == 1 else i, t, "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def _library(path):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def test_token_files_hold_the_library_ids_in_order(spark, tmp_path):
    path, tokenizer = str(tmp_path / "ids"), _library(WORD_FILE)
    token_files.write_token_files(_docs(spark).repartition(3), path, WORD_FILE, end_id=1)
    start = 0
    rows = {r.doc_id: r for r in token_files.token_file_digests(spark, path).collect()}
    ids = {r.doc_id: r.ids for r in token_files.read_token_files(spark, path).collect()}
    for doc_id in sorted(rows, key=lambda i: -1 if i is None else i):
        text = ODD_TEXTS[1 if doc_id is None else doc_id]
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert ids[doc_id] == want
        assert rows[doc_id][1:] == (start, len(want), zlib.crc32(np.array(want, "<u4")))
        start += len(want)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(0, 60_000), max_size=3000), st.integers(1, 2000))
def test_segments_decode_to_their_ids(ids, copies):
    ids = np.array(ids + ids[:1] * copies, np.uint32)
    assert (token_files.decode_segment(**token_files.encode_segment(ids)) == ids).all()


def test_damaged_block_is_noticed():
    stored = token_files.encode_segment(np.arange(5000, dtype=np.uint32) % 700)
    words = bytearray(stored["blocks"][0]["words"])
    words[10] ^= 1
    stored["blocks"][0]["words"] = bytes(words)
    with pytest.raises(ValueError):
        token_files.decode_segment(**stored)


def test_each_block_decodes_alone():
    ids = np.arange(token_files.BLOCK_IDS + 5, dtype=np.uint32) % 900
    stored = token_files.encode_segment(ids)
    assert len(stored["blocks"]) == 2
    assert (token_files.decode_segment(stored["symbols"], stored["frequencies"], stored["blocks"][1:]) == ids[-5:]).all()


def test_token_counts_match_the_library(spark):
    tokenizer = _library(BYTE_FILE)
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_tokens) for r in token_counts.token_counts(_docs(spark), BYTE_FILE).collect())
    want = sorted((-1 if i == 1 else i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False)))
                  for i, t in enumerate(ODD_TEXTS))
    assert got == want


def test_token_counts_of_an_empty_table(spark):
    assert token_counts.token_counts(_docs(spark).where("false"), BYTE_FILE).count() == 0


def test_pieces_match_the_library_and_decode(spark):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    rows = piece_codec.encode_texts(_docs(spark), PIECE_FILE, decoded="decoded").collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        if row.text is None:
            assert row.piece_ids is None and row.decoded is None
        else:
            assert row.piece_ids == library.encode(row.text)
            assert row.decoded == row.text.replace("▁", " ")


def test_unigram_scores_match_the_library():
    import random

    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as proto

    model, chance = proto.ModelProto(), random.Random(1)
    with open(PIECE_FILE, "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece in model.pieces:  # made-up scores of a usual size
        if piece.type == proto.ModelProto.SentencePiece.NORMAL:
            piece.score = -5 - 8 * chance.random()
    codec = piece_codec.PieceCodec(model.SerializeToString())
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    for text in ("the quick brown foxes jumped hesitantly", "a  b", "naïve Übung, 12.5 日本", "for (i = 0; i < n; ++i) {}"):
        assert codec.encode(text) == library.encode(text)


def test_word_table_forgets_rare_words_but_gives_the_same_values():
    table = words.WordTable(lambda new: [[ord(c) for c in w] for w in new], "uint32", max_words=50)
    chance = random.Random(2)
    for _ in range(200):
        texts = [[str(int(chance.expovariate(0.02))) for _ in range(chance.randint(0, 30))] for _ in range(3)]
        values, sizes = table.expand(texts)
        assert values.tolist() == [ord(c) for t in texts for w in t for c in w] and sizes.tolist() == [sum(map(len, t)) for t in texts]
    assert "1" in table
