import base64
import hashlib
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from foliomill.llm import byte_pairs, queries
from foliomill.llm.byte_pairs import BytePairCodec
from foliomill.llm.packing import pack_documents, plan_sequences
from foliomill.llm.perfect_hash import PerfectHash
from foliomill.llm.pretokens import PreTokens
from foliomill.llm.token_store import TokenStore, write_token_store
from foliomill.llm.tokenizing import TextEncoder, pack_ids, resolve_tokenizer_path
from tests.llm.corpora import DOCS_SCHEMA, make_dirty_corpus_df, make_edge_case_corpus
from tests.support.frames import (
    apply,
    assert_rows_equal,
    collect_dicts,
    make_df,
    read_table_rows,
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXTS = st.lists(
    st.text("'''strevmld   \n\t\x1c\x85 1.é日😀") | st.text(), max_size=4
)


def load_reference_encoder(filename=queries.VOCABULARY_FILE):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(filename)))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def plain_ids():
    return load_reference_encoder()


@pytest.fixture(scope="module")
def ranked_ids():
    lines = (
        resolve_tokenizer_path(queries.MULTILINGUAL_RANKS_FILE)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def sample(sample_dir):
    return dict(
        sorted(
            (row["doc_id"], row["text"])
            for row in read_table_rows(sample_dir, "documents")
        )
    )


@pytest.fixture
def encoder():
    return TextEncoder(resolve_tokenizer_path(queries.VOCABULARY_FILE), end_id=2)


@given(EDGE_CASE_TEXTS)
@settings(max_examples=1000, deadline=None)
def test_pretokenization_matches_reference_regex(texts):
    pretokens = PreTokens(texts)
    actual = [
        [pretokens.words[i] for i in pretokens.occurrences[start:end]]
        for start, end in pairwise(pretokens.bounds)
    ]
    assert actual == [regex.findall(PATTERN, text) for text in texts]


@pytest.mark.parametrize("name", [queries.VOCABULARY_FILE, "word_bpe_49k.json"])
def test_encoder_matches_huggingface_tokenizer(name):
    texts = [text or "" for text in make_edge_case_corpus().values()]
    reference_encoder = load_reference_encoder(name)
    encoder = TextEncoder(resolve_tokenizer_path(name), end_id=7)
    assert (
        encoder(texts)
        == encoder(texts)
        == [pack_ids([*reference_encoder(text), 7]) for text in texts]
    )


@given(st.lists(st.integers(1, 30), max_size=60))
def test_sequence_plan_matches_reference_bin_packing(lengths):
    large_lengths = sorted(n for n in lengths if n > 10)
    bins = []
    while large_lengths:
        bins.append([large_lengths.pop()])
        if candidates := [n for n in large_lengths if n + bins[-1][0] <= 30]:
            bins[-1].append(large_lengths.pop(large_lengths.index(candidates[-1])))
    for length in sorted((n for n in lengths if n <= 10), reverse=True):
        if all(sum(bin_items) + length > 30 for bin_items in bins):
            bins.append([])
        max(
            (bin_items for bin_items in bins if sum(bin_items) + length <= 30), key=sum
        ).append(length)
    planned_bins = [
        [length for length, count in layout.contents for _ in range(count)]
        for layout in plan_sequences(Counter(lengths), 30)
        for _ in range(layout.count)
    ]
    assert sorted(map(sum, planned_bins)) == sorted(map(sum, bins))
    assert sorted(sum(planned_bins, [])) == sorted(lengths)


def test_sample_chunks_are_packed_with_low_padding(
    spark, sample_dir, sample, plain_ids
):
    tokens_by_doc = {doc_id: [*plain_ids(text), 2] for doc_id, text in sample.items()}
    chunks_by_doc = defaultdict(list)
    chunks_by_sequence = defaultdict(list)
    for row in queries.packed_sequences(spark, sample_dir).collect():
        assert row.ids_crc32 == zlib.crc32(
            pack_ids(tokens_by_doc[row.doc_id][row.start :][: row.length])
        )
        chunks_by_doc[row.doc_id].append((row.piece, row.start, row.length))
        chunks_by_sequence[row.sequence_id].append((row.offset, row.length))
    for doc_id, token_ids in tokens_by_doc.items():
        lengths = [(len(token_ids) - 1) % 1024 + 1] + [1024] * (
            (len(token_ids) - 1) // 1024
        )
        starts = accumulate(lengths, initial=0)
        assert sorted(chunks_by_doc[doc_id]) == list(
            zip(range(len(lengths)), starts, lengths)
        )
    for chunks in chunks_by_sequence.values():
        offsets, lengths = zip(*sorted(chunks))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 1024
    assert (
        len(chunks_by_sequence) <= 1.02 * sum(map(len, tokens_by_doc.values())) / 1024
    )


def test_packing_round_trips_edge_case_documents(encoder, plain_ids):
    corpus = make_edge_case_corpus() | {500: " a" * 15, 501: " a" * 16}
    chunks_by_doc = defaultdict(dict)
    for sequence in pack_documents(
        make_dirty_corpus_df(corpus, "ids", "offset"), encoder, 16
    ).collect():
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(token_ids) <= 16
        for chunk in sequence.pieces:
            chunks_by_doc[chunk.doc_id][chunk.start] = token_ids[chunk.offset :][
                : chunk.length
            ]
    assert (sorted(chunks_by_doc[500]), sorted(chunks_by_doc[501])) == ([0], [0, 1])
    assert {
        doc_id: [
            token for _, token_ids in sorted(chunks.items()) for token in token_ids
        ]
        for doc_id, chunks in chunks_by_doc.items()
    } == {doc_id: [*plain_ids(text), 2] for doc_id, text in corpus.items()}
    assert collect_dicts(pack_documents(make_df([], DOCS_SCHEMA), encoder, 16)) == []


@pytest.mark.parametrize("n_keys", [0, 1, 64, 50_000])
def test_perfect_hash_is_collision_free_minimal_and_compact(n_keys):
    keys = np.arange(n_keys) * 3 - 7
    perfect_hash = PerfectHash(PerfectHash.build(keys).data)
    assert sorted(perfect_hash(keys)) == list(range(n_keys))
    assert len(perfect_hash.data) <= n_keys / 2 + 100


def test_sample_tokens_round_trip_through_shard_files(
    spark, sample_dir, sample, plain_ids, tmp_path
):
    encoded_docs = [[*plain_ids(text), 0] for text in sample.values()]
    lengths = list(map(len, encoded_docs))
    checksums = [zlib.crc32(pack_ids(token_ids)) for token_ids in encoded_docs]
    expected = zip(sample, accumulate(lengths, initial=0), lengths, checksums)
    assert_rows_equal(
        queries.stored_tokens(spark, sample_dir, str(tmp_path / "a store")), expected
    )
    shards = [np.fromfile(path, "<u2") for path in sorted(tmp_path.glob("*/shards/*"))]
    assert np.array_equal(np.concatenate(shards), np.concatenate(encoded_docs))


def test_token_store_handles_task_retries_and_unknown_keys(spark, plain_ids, tmp_path):
    class FlakyEncoder(TextEncoder):
        def __call__(self, texts):
            if not TaskContext.get().attemptNumber():
                raise OSError("lost")
            return super().__call__(texts)

    corpus = make_edge_case_corpus()
    wide_id_encoder = FlakyEncoder(
        resolve_tokenizer_path(queries.VOCABULARY_FILE), end_id=70_000
    )
    write_token_store(
        make_dirty_corpus_df(corpus, "shard", "file"), wide_id_encoder, str(tmp_path)
    )
    store = TokenStore(spark, str(tmp_path))
    expected = {doc_id: [*plain_ids(text), 70_000] for doc_id, text in corpus.items()}
    assert {doc_id: store.get(doc_id).tolist() for doc_id in corpus} == expected
    assert all(store.get(doc_id) is None for doc_id in range(1000, 1500))
    lookup_keys = make_df(
        [(doc_id,) for doc_id in [*corpus, *corpus, None, *range(1000, 1500)]],
        "doc_id long",
    )
    result = store.read(lookup_keys).select("doc_id", "ids")
    assert_rows_equal(
        result,
        [(doc_id, pack_ids(token_ids)) for doc_id, token_ids in expected.items()],
    )
    with pytest.raises(FileExistsError):
        write_token_store(make_dirty_corpus_df(corpus), wide_id_encoder, str(tmp_path))


def test_empty_token_store_returns_no_results(encoder, tmp_path):
    store = write_token_store(make_df([], DOCS_SCHEMA), encoder, str(tmp_path))
    assert (
        store.get(1) is None
        and collect_dicts(store.read(make_df([(1, "")], DOCS_SCHEMA))) == []
    )


def test_sample_bpe_encoding_matches_tiktoken(spark, sample_dir, sample, ranked_ids):
    expected = [
        (
            doc_id,
            len(token_ids),
            *(
                hashlib.sha256(data).hexdigest()
                for data in (pack_ids(token_ids), text.encode())
            ),
        )
        for doc_id, text in sample.items()
        for token_ids in [ranked_ids(text)]
    ]
    assert_rows_equal(queries.byte_pair_round_trip(spark, sample_dir), expected)


@pytest.mark.parametrize("common_bytes", [0, 20_000])
def test_edge_case_texts_round_trip_with_any_common_word_budget(
    monkeypatch, ranked_ids, common_bytes
):
    monkeypatch.setattr(byte_pairs, "COMMON_BYTES", common_bytes)
    corpus = make_edge_case_corpus()
    codec = BytePairCodec(resolve_tokenizer_path(queries.MULTILINGUAL_RANKS_FILE))
    encoded = codec.encode(make_dirty_corpus_df(corpus, "word", "ids"))
    expected = [
        (doc_id, pack_ids(ranked_ids(text)), (text or "").encode())
        for doc_id, text in corpus.items()
    ]
    assert_rows_equal(encoded.select("*", codec.decode("ids")), expected)


def test_round_trip_handles_edge_cases_and_empty_input(ranked_ids):
    corpus = make_edge_case_corpus()
    codec = BytePairCodec(resolve_tokenizer_path(queries.MULTILINGUAL_RANKS_FILE))
    expected = [
        (doc_id, pack_ids(ranked_ids(text)), (text or "").encode())
        for doc_id, text in corpus.items()
    ]
    result = codec.round_trip(make_dirty_corpus_df(corpus, "decoded", "ids"))
    assert_rows_equal(result.select("doc_id", "ids", "decoded"), expected)
    assert collect_dicts(codec.round_trip(make_df([], DOCS_SCHEMA))) == []


def test_decode_handles_null_empty_and_unknown_ids(ranked_ids):
    codec, (token_id,) = BytePairCodec(
        resolve_tokenizer_path(queries.MULTILINGUAL_RANKS_FILE)
    ), ranked_ids("a")
    packed_ids = [
        None,
        b"",
        pack_ids([token_id, 2**32 - 1, token_id]),
        pack_ids([token_id]),
    ]
    assert apply(codec.decode, packed_ids, "binary") == [
        b"",
        b"",
        "a\ufffda".encode(),
        b"a",
    ]
    assert (
        collect_dicts(
            codec.encode(make_df([], DOCS_SCHEMA)).select(codec.decode("ids"))
        )
        == []
    )
