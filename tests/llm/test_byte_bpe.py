import base64
import hashlib

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm import plain
from touchline.llm import word_encoder
from touchline.llm.byte_bpe import ByteBpeTokenizer
from touchline.llm.jobs import (
    BYTE_BPE_RANKS_FILE,
    PACKING_TOKENIZER,
    tokenize_documents,
)
from touchline.llm.word_encoder import WordEncoder, get_tokenizer_path

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BYTE_TOKENIZER = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def bpe():
    return ByteBpeTokenizer.from_ranks(get_tokenizer_path(BYTE_BPE_RANKS_FILE))


@pytest.fixture(scope="module")
def by_ranks():
    lines = map(
        bytes.split, get_tokenizer_path(BYTE_BPE_RANKS_FILE).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, PACKING_TOKENIZER])
def encoder(request):
    return WordEncoder(get_tokenizer_path(request.param).read_text("utf-8")).checked()


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text("ast'S  \n\t.,!?1é́ \u0085 \x1cΣ日😀<|", max_size=30),
        min_size=1,
        max_size=8,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    expected_ids = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == expected_ids


def test_cache_resets_when_full(encoder, monkeypatch):
    monkeypatch.setattr(word_encoder, "MEMO_BYTES", 300)
    for seed in range(5):
        text = " ".join(plain.generate_words(seed, 40))
        assert (
            encoder.encode(pa.array([text]))[0].as_py()
            == encoder.tokenizer.encode(text).ids
        )
        assert len(encoder._memo) <= 40


def test_rejects_tokenizer_with_incompatible_word_boundaries():
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(BYTE_TOKENIZER)))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    with pytest.raises(ValueError, match="must split words"):
        WordEncoder(tokenizer.to_str()).checked()


def test_job_matches_tiktoken_and_round_trips(
    spark, corpus_dir, corpus_texts, by_ranks
):
    def build_expected_row(doc_id, text):
        ids = by_ranks(text)
        digests = (
            hashlib.sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests, len(text)

    result = tokenize_documents(spark, corpus_dir)
    assert sorted(map(tuple, result.collect())) == sorted(
        build_expected_row(doc_id, text or "") for doc_id, text in corpus_texts.items()
    )
    assert "Exchange" not in plain.get_physical_plan(result)


def test_edge_case_texts_match_reference_offsets_and_round_trip(spark, bpe, by_ranks):
    texts = [*plain.EDGE_CASE_TEXTS, "twice", "twice"]
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(BYTE_TOKENIZER)))
    tokenizer.encode_special_tokens = True
    encoded = bpe.encode(
        plain.documents(spark, texts).selectExpr(
            "*", "'old' AS IDS", "int(NULL) AS `a.b`"
        )
    )
    assert encoded.columns == ["doc_id", "a.b", "ids", "starts", "ends"]
    for row, text in zip(sorted(encoded.collect()), texts, strict=True):
        assert row.ids == by_ranks(text or "")
        assert list(zip(row.starts, row.ends)) == tokenizer.encode(text or "").offsets
    assert [row.text for row in sorted(bpe.decode(encoded).collect())] == [
        text or "" for text in texts
    ]
    assert bpe.decode(bpe.encode(plain.documents(spark, []))).isEmpty()


def test_decode_handles_partial_characters_and_unknown_ids(spark, by_ranks):
    ids = by_ranks("a😀b")
    rows = list(enumerate([ids[:2], ids[2:], None, [], [ids[0], None, -1, 10**6]]))
    bpe = ByteBpeTokenizer.from_json(get_tokenizer_path(BYTE_TOKENIZER))
    decoded = bpe.decode(spark.createDataFrame(rows, "n int, ids array<int>"))
    head, tail, null, empty, unknown = sorted(decoded.collect())
    assert head.bytes + tail.bytes == "a😀b".encode()
    assert (head.text, tail.text, null.text, empty.text) == ("a�", "�b", "", "")
    assert unknown.text == "a" + "�" * 3
