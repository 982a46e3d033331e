"""Test token counts against those of the underlying tokenizer libraries."""

from base64 import b64decode
from functools import partial

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from matchlake.llm.corpus import read_table
from matchlake.llm.pre_tokens import CONTRACTIONS, PreTokenizer
from matchlake.llm.queries import TOKENIZER_FILE, token_counts
from matchlake.llm.token_counts import count_tokens
from matchlake.llm.tokenizer_files import load_tokenization
from matchlake.llm.words import iter_pieces
from tests.llm.support import write_corpus
from tests.support import rows

FRAGMENTS = [
    *CONTRACTIONS,
    "'",
    "'",
    " ",
    " ",
    "\n",
    "\t",
    " ",
    "\x1c",
    "\x85",
    "S",
    "7",
    "!",
    "é",
    "😀",
]
# Pre-tokenization regex used by standard byte-level tokenizers.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=14
).map("".join)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir):
    return Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILE))


@pytest.fixture(scope="module")
def border(tokenizer_dir):
    return load_tokenization(str(tokenizer_dir / TOKENIZER_FILE)).border


@pytest.fixture(
    scope="module",
    params=["word_bpe_49k.json", "piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken"],
)
def other_kind(request, tokenizer_dir):
    """Return the path, split and count steps, and library token counter for a format other than byte-level JSON."""
    path = str(tokenizer_dir / request.param)
    if path.endswith(".model"):
        encode = SentencePieceProcessor(model_file=path).encode
    elif path.endswith(".tiktoken"):
        lines = (tokenizer_dir / request.param).read_bytes().splitlines()
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encode = Encoding(
            "whole", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
    else:
        encode = partial(Tokenizer.from_file(path).encode, add_special_tokens=False)
    return path, load_tokenization(path), lambda text: len(encode(text or ""))


@settings(deadline=None, max_examples=600)
@given(st.lists(st.lists(TEXTS, min_size=1, max_size=3), min_size=1, max_size=4))
def test_pre_tokens_match_reference_tokenizer(tokenizer, segmented_texts):
    special_token, expected = "<|endoftext|>", []
    for text_index, segments in enumerate(segmented_texts):
        pre_tokenized = [
            [
                segment[a:b]
                for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(segment)
            ]
            for segment in segments
        ]
        expected += [
            (text_index, token)
            for tokens in pre_tokenized
            for token in (special_token, *tokens)
        ][1:]
    text_indices, tokens = PreTokenizer(tokenizer).split(
        pa.array([special_token.join(segments) for segments in segmented_texts])
    )
    assert list(zip(text_indices.tolist(), tokens.to_pylist())) == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(TEXTS | st.just("<|endoftext|>"), max_size=6).map("".join),
    st.integers(1, 9),
)
def test_chunking_preserves_tokens(tokenizer, border, text, chunk_size):
    chunks = [
        chunk.decode()
        for _, batch in iter_pieces([text.encode()], None, chunk_size, border)
        for chunk in batch
    ]
    encode = partial(tokenizer.encode, add_special_tokens=False)
    assert [token for chunk in chunks for token in encode(chunk).ids] == encode(
        text
    ).ids


@pytest.mark.parametrize(
    "folder, broadcast_bytes", [("small", 20_000), ("odd", 0), ("odd", 10**7)]
)
def test_counts_do_not_depend_on_broadcast_size(
    spark, corpora, tokenizer, tokenizer_dir, folder, broadcast_bytes
):
    documents = read_table(spark, corpora[folder], "documents")
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(tokenizer.encode(text or "", add_special_tokens=False)),
        )
        for doc_id, text in rows(documents, "doc_id", "text")
    ]
    assert (
        rows(
            count_tokens(
                documents, str(tokenizer_dir / TOKENIZER_FILE), broadcast_bytes, 5000
            )
        )
        == expected
    )


@settings(deadline=None, max_examples=600)
@given(
    st.lists(
        TEXTS | st.sampled_from(["<|endoftext|>", "<s>", "▁", " " * 17]), max_size=5
    ).map("".join)
)
def test_counts_per_pre_token_sum_to_full_text_count_for_other_formats(
    other_kind, text
):
    _, (split, count_subwords, _), count_reference_tokens = other_kind
    assert sum(
        map(count_subwords, split(pa.array([text]))[1].to_pylist())
    ) == count_reference_tokens(text)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_counts_match_reference_library_for_other_formats(
    spark, corpora, other_kind, folder
):
    path, _, count_reference_tokens = other_kind
    documents = read_table(spark, corpora[folder], "documents")
    expected = [
        (doc_id, count_reference_tokens(text))
        for doc_id, text in rows(documents, "doc_id", "text")
    ]
    assert rows(count_tokens(documents, path), "doc_id", "n_tokens") == expected


def test_rejects_tokenizer_without_pre_tokenizer(tokenizer, tmp_path):
    model_only_tokenizer = Tokenizer(tokenizer.model)
    model_only_tokenizer.save(str(tmp_path / "uncut.json"))
    with pytest.raises(ValueError, match="pre-tokens"):
        load_tokenization(str(tmp_path / "uncut.json"))


def test_token_limit_is_inclusive(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=[(1, " a" * 512), (2, " a" * 513)])
    assert rows(token_counts(spark, data_dir)) == [
        (1, 1024, 512, False),
        (2, 1026, 513, True),
    ]


def test_pre_tokenizer_rejects_tokenizer_that_normalizes_text(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        PreTokenizer(Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json")))
