import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from rollstat.llm import byte_bpe, packing, token_counts
from tests.llm.made_up import ODD_ROWS, documents, prose

TEXTS = ["don't  stop 'til\tyou ", " lead", "foo <|endoftext|> bar.\nNew line", "x\x0b y z\x0b", "a　b c", "日本 語 😀😀 x",
         " ".join(prose(1, 400)), *(text for _, text in ODD_ROWS)]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_byte_bpe_round_trip(spark, folder):
    ranks = os.path.join(folder, "byte_bpe_50k.tiktoken")
    encoding = byte_bpe.load_encoding(ranks)
    encoded = byte_bpe.encode_documents(documents(spark, enumerate(TEXTS)), ranks)
    for row in byte_bpe.decode_documents(encoded, ranks).collect():
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == encoding.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text
    assert byte_bpe.encode_documents(documents(spark, []), ranks).count() == 0


def test_long_texts_are_cut_at_safe_places(folder):
    encoding = byte_bpe.load_encoding(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    for text in filter(None, TEXTS):
        parts = list(byte_bpe.safe_parts(text, 3))
        assert "".join(parts) == text
        assert [i for part in parts for i in encoding.encode_ordinary(part)] == encoding.encode_ordinary(text)


def test_word_by_word_ids_are_those_of_the_tokenizer(folder):
    tokenizer = packing.load_tokenizer(os.path.join(folder, "byte_bpe_50k.json"))
    for text, ids in zip(TEXTS, tokenizer.ids(TEXTS), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "").tolist()


def test_token_counts_match_the_unigram_tokenizer(spark, folder):
    model = os.path.join(folder, "piece_bpe_32k.model")
    pieces = token_counts.read_pieces(model)
    worst = min(score for _, score in pieces)
    special = [("<unk>", worst), *((f"<0x{byte:02X}>", worst) for byte in range(256))]
    unigram = Tokenizer(models.Unigram(special + pieces, unk_id=0, byte_fallback=True))
    found = token_counts.count_tokens(documents(spark, enumerate(TEXTS)), model).collect()
    for row in found:
        text = TEXTS[row.doc_id]
        expected = len(unigram.encode("▁" + text.replace(" ", "▁")).ids) if text else 0
        assert row.n_tokens == expected, text


def test_words_end_at_any_white_space(spark, folder):
    texts = ["one\ntwo\tthree   four", " lead and trail \n", "\n \t", "", None]
    found = token_counts.count_tokens(documents(spark, enumerate(texts)), os.path.join(folder, "piece_bpe_32k.model")).collect()
    assert {row.doc_id: row.n_words for row in found} == {0: 4, 1: 3, 2: 0, 3: 0, 4: 0}


def test_pieces_are_packed_without_gaps(spark, folder):
    rows = [(i, " ".join(prose(i, 3 * i % 700))) for i in range(60)] + ODD_ROWS
    pieces = packing.token_pieces(documents(spark, rows), os.path.join(folder, "byte_bpe_50k.json"), 2, capacity=256)
    packed = packing.pack(pieces.withColumn("offset", pieces.start * 0), capacity=256).toPandas()
    assert len(packed) == pieces.count()
    packed = packed.sort_values(["sequence_id", "offset"])
    before = packed.groupby("sequence_id")["length"].cumsum() - packed["length"]
    assert (before == packed["offset"]).all() and packed.groupby("sequence_id")["length"].sum().max() <= 256
    assert packed["sequence_id"].nunique() <= 1.03 * packed["length"].sum() / 256 + 1
    assert (packed.loc[packed["piece"] > 0, "length"] == 256).all()
    tokenizer = packing.load_tokenizer(os.path.join(folder, "byte_bpe_50k.json"))
    one = packed[packed["doc_id"] == 59].sort_values("piece")
    expected = tokenizer.encode(dict(rows)[59]).tobytes() + np.array([2], "<u4").tobytes()
    assert zlib.crc32(b"".join(map(bytes, one["token_ids"]))) == zlib.crc32(expected)


def test_new_words_are_encoded_without_extra_tokens(folder, monkeypatch):
    tokenizer = packing.ByteBpe(os.path.join(folder, "byte_bpe_50k.json"))
    encode, made = tokenizer.encode, []
    texts = ["one two\nthree it's", " \x0bfour  five six\u00a0 seven\n", "", "eight\t \x0b nine\x0bten ", "\n eleven twelve"]
    expected = [encode(text).tobytes() for text in texts]
    monkeypatch.setattr(tokenizer, "encode", lambda text: made.append(encode(text)) or made[-1])
    assert list(tokenizer.ids(texts)) == expected
    assert sum(map(len, made)) <= sum(map(len, expected)) // 4


def test_lengths_that_fit_nowhere_get_no_sequence(spark):
    rows = spark.createDataFrame([(1, 5), (2, None), (3, 0), (4, 11), (5, 5)], "doc_id long, length long")
    found = {r.doc_id: (r.sequence_id, r.offset) for r in packing.pack(rows, capacity=10).collect()}
    assert found[2] == found[3] == found[4] == (None, None)
    assert found[1][0] == found[5][0] and {found[1][1], found[5][1]} == {0, 5}
    assert packing.pack(rows.where("false"), capacity=10).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_plans_place_every_piece_and_stay_near_the_least(seed):
    rng = np.random.default_rng(seed)
    sizes = [rng.integers(1, 1025, 3000), rng.integers(1, 300, 3000), rng.integers(500, 600, 900), np.full(70, 400)][seed]
    histogram = {int(size): int(n) for size, n in zip(*np.unique(sizes, return_counts=True))}
    plan = packing.best_plan(histogram, 1024)
    placed: dict[int, int] = {}
    for bins in plan.by_space.values():
        for fill, copies in bins:
            assert sum(size * times for size, times in fill) <= 1024
            for size, times in fill:
                placed[size] = placed.get(size, 0) + times * copies
    assert placed == histogram
    apart = max(sizes.sum() / 1024, (sizes > 512).sum(), len(sizes) / (1024 // sizes.min()))
    assert plan.n_sequences() <= 1.02 * apart + 1
