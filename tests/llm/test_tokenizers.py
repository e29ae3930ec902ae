"""Test streaming BPE and finite-state token counting against the reference tokenizers library."""

import hashlib
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starworks.llm import queries
from starworks.llm.bpe_stream import (
    Codec,
    Decoder,
    Encoder,
    decode,
    encode,
    compute_lookahead_bytes,
)
from starworks.llm.byte_bpe import BOUNDARY_MARKER, ByteBpe
from starworks.llm.corpus import get_tokenizer_path
from starworks.llm.token_counts import TokenCounter, count_tokens
from tests.helpers import multiset, make_df, get_physical_plan, collect_rows
from tests.llm.texts import make_documents_df, make_edge_case_rows

_PARTS = [*"'re \n1!é😀", "'s", "'ll", "<|endoftext|>", "<|end", "the"]
_RUNS = ["ab" * 200, "-" * 333, " " * 300, "語" * 150, "0" * 301]
TEXTS = st.lists(
    st.sampled_from(_PARTS + _RUNS) | st.text(max_size=4), max_size=12
).map("".join)


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def codec(bpe):
    return Codec(bpe)


@pytest.fixture(scope="module")
def cramped_counter(bpe):
    """Return a counter with low limits to force multiple chunks, scans and state table resets."""
    return TokenCounter(bpe, chunk_bytes=7, lanes=20, max_states=50)


def test_pre_tokenization_matches_reference_across_unicode(bpe, library):
    code_points = [code for code in range(0x110000) if not 0xD800 <= code < 0xE000]
    text = "".join(
        f"a{chr(code)}1{chr(code)}\n{chr(code)}" for code in code_points[:0x3100]
    )
    text += "".join(map(chr, code_points[0x3100:0x32000] + code_points[0x32000::97]))
    expected = [len(piece) for piece, _ in library.pre_tokenizer.pre_tokenize_str(text)]
    assert [len(piece) for piece in bpe.broken(text).split(BOUNDARY_MARKER)] == expected


@given(text=TEXTS, step=st.sampled_from([1, 5, 64, 1000]))
def test_token_ids_are_independent_of_chunk_size(codec, library, text, step):
    encoder = Encoder(codec)
    ids = b"".join(
        encoder.feed(text[start : start + step]) for start in range(0, len(text), step)
    )
    assert ids + encoder.finish() == packed(encode_token_ids(library, text))


@pytest.mark.parametrize("unit", ["a", "abc", " ", "=", "語"])
def test_long_piece_is_encoded_in_constant_memory(codec, library, unit):
    encoder, ids = Encoder(codec), b""
    max_pending_bytes = (
        codec.lookahead + codec.undecided + max(map(len, codec.bpe.spellings)) + 3
    )
    for _ in range(100):
        ids += encoder.feed(unit * 100)
        assert len(encoder.pending.encode()) <= max_pending_bytes
    assert ids + encoder.finish() == packed(encode_token_ids(library, unit * 10_000))


@given(
    prefix=st.text("aehinrst-=", min_size=150, max_size=200),
    suffix=st.text("aehinrst-="),
)
def test_input_beyond_lookahead_does_not_change_stable_tokens(
    bpe, codec, prefix, suffix
):
    stable_tokens, _ = codec.stable_tokens(prefix.encode())
    assert bpe.merge((prefix + suffix).encode())[: len(stable_tokens)] == stable_tokens


def test_lookahead_accounts_for_chained_merges():
    class ChainedMergeBpe:
        """BPE stub where the 'd' in 'abcd' determines whether 'a' is merged."""

        spellings = (b"a", b"b", b"c", b"d", b"cd", b"bc", b"ab")
        merges = ((2, 3, 4), (1, 2, 5), (0, 1, 6))

    assert compute_lookahead_bytes(ChainedMergeBpe) == 3


@given(ids=st.lists(st.integers(0, 300) | st.integers(0, 50_300), max_size=20))
def test_incremental_decoding_matches_reference(codec, library, ids):
    decoder = Decoder(codec)
    text = "".join(decoder.feed(packed([id_])) for id_ in ids) + decoder.finish()
    assert text == library.decode(ids, skip_special_tokens=False)


@settings(max_examples=30)
@given(texts=st.lists(TEXTS, min_size=1, max_size=3))
def test_counts_are_independent_of_chunking_and_state_resets(
    cramped_counter, library, texts
):
    assert cramped_counter.count(texts).tolist() == [
        len(encode_token_ids(library, text)) for text in texts
    ]


def test_piece_cache_size_is_bounded(bpe, library):
    codec = Codec(bpe, remembered_pieces=8)
    text = " ".join(map(str, range(100)))
    assert codec.encode(text) == packed(encode_token_ids(library, text))
    assert len(codec.piece_ids) <= 8


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(get_tokenizer_path(queries.WORD_VOCABULARY))


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_counts_encodes_and_decodes_edge_case_rows(
    spark, byte_vocabulary, library, rows
):
    docs_df = make_documents_df(spark, rows)
    expected = [
        (id_, text or "", encode_token_ids(library, text)) for id_, text in rows
    ]
    assert collect_rows(count_tokens(docs_df, byte_vocabulary)) == multiset(
        *((id_, len(text.encode()), len(ids)) for id_, text, ids in expected)
    )
    encoded_df = encode(docs_df, byte_vocabulary)
    assert collect_rows(encoded_df) == multiset(
        *((id_, packed(ids)) for id_, _, ids in expected)
    )
    assert collect_rows(decode(encoded_df, byte_vocabulary)) == multiset(
        *(row[:2] for row in expected)
    )


def test_null_token_ids_decode_to_empty_string(spark, byte_vocabulary):
    encoded_df = make_df(spark, "doc_id long, token_ids binary", [(1, None)])
    assert collect_rows(decode(encoded_df, byte_vocabulary)) == multiset((1, ""))


def test_queries_match_reference_without_shuffle(
    spark, sample_dir, sample_texts, library
):
    counts, digests = [], []
    for doc_id, text in sample_texts.items():
        ids, text_bytes = encode_token_ids(library, text), text.encode()
        counts.append((doc_id, len(text_bytes), len(ids), len(ids) > 512))
        hashes = (
            hashlib.sha256(content).hexdigest() for content in (packed(ids), text_bytes)
        )
        digests.append((doc_id, len(ids), *hashes))
    for query, expected in (queries.token_counts, counts), (
        queries.bpe_round_trip,
        digests,
    ):
        result_df = query(spark, sample_dir)
        assert "Exchange" not in get_physical_plan(result_df)
        assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
        assert collect_rows(result_df) == multiset(*expected)


def test_long_repeating_sequences_are_counted_in_few_passes(monkeypatch, bpe, library):
    counter, passes = TokenCounter(bpe), []
    original_run = counter._transducer.run
    monkeypatch.setattr(
        counter._transducer,
        "run",
        lambda *args: passes.append(1) or original_run(*args),
    )
    text = "-" * 100_000 + " " + "abc" * 30_000
    assert counter.count([text]).tolist() == [len(encode_token_ids(library, text))]
    assert len(passes) < 20


@pytest.mark.parametrize("unit", ["0", "ab", "語"])
def test_repeating_sequences_stay_aligned_across_scans(bpe, library, unit):
    texts = [unit * length for length in range(290, 310)]
    counts = TokenCounter(bpe, chunk_bytes=7, lanes=20).count(texts)
    assert counts.tolist() == [len(encode_token_ids(library, text)) for text in texts]
