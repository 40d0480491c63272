import codecs
from hashlib import sha256
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken

from tests.llm.corpus import documents, edge_case_rows, read_documents
from tests.support import assert_same_rows, make_df, collect_tuples
from tillstream.llm import queries
from tillstream.llm.bpe import decode, encode
from tillstream.llm.pieces import SPLIT_PATTERN, split
from tillstream.llm.transducer import StreamDecoder, Transducer, compile_merges

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_default_tokenizer()


def reference_encoder(ranks, pattern):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


def test_query_matches_tiktoken(spark, shop_dir, tokenizer):
    ref_encode = reference_encoder(tokenizer.ranks, tokenizer.pattern)
    expected = [
        (
            doc_id,
            len(ref_encode(text)) // 4,
            sha256(ref_encode(text)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in read_documents(shop_dir)
    ]
    assert_same_rows(queries.bpe_round_trip(spark, shop_dir), expected)


@pytest.mark.parametrize(
    ("max_transitions", "at_once"), [(1, 100), (500, 1), (500, 3000), (1 << 19, 3000)]
)
def test_transducer_matches_tiktoken_on_unsplit_text_across_table_sizes(
    tokenizer, max_transitions, at_once
):
    rng = Random(1)
    ref_encode = reference_encoder(tokenizer.ranks, r"(?s).+")
    transducer = Transducer(
        tokenizer.ranks, compile_merges(tokenizer.ranks), max_transitions
    )
    vocab = [token.decode(errors="ignore") for token in tokenizer.ranks]
    alphabets = rng.choices([vocab, vocab, "ab", "a", ".- ", "0o", "éß日😀"], k=3000)
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(0, 12))) for alphabet in alphabets
    ]
    for batch in (
        texts[start : start + at_once] for start in range(0, len(texts), at_once)
    ):
        assert transducer.encode(pa.array(batch)).to_pylist() == list(
            map(ref_encode, batch)
        )


@pytest.mark.parametrize(
    "pattern", [SPLIT_PATTERN, r"(\w)(\w?)|\s"], ids=["usual", "with groups and gaps"]
)
def test_split_returns_regex_matches(pattern):
    rng = Random(1)
    alphabet = [
        *"'''   \n\t\x1c\x85\xa0\u2003stmdlS1½.-é日😀\u0301\0",
        "re",
        "ve",
        "ll",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 9))) for _ in range(30_000)]
    values, offsets = split(pa.array(["not this one", *texts])[1:], pattern)
    values = values.cast(pa.string()).to_pylist()
    expected = [[match[0] for match in regex.finditer(pattern, text)] for text in texts]
    assert [values[start:stop] for start, stop in pairwise(offsets)] == expected


def test_rejects_vocabulary_not_derivable_from_merges():
    with pytest.raises(ValueError, match="Token 256"):
        compile_merges(SINGLE_BYTE_RANKS | {b"abc": 256})


def test_stream_decoder_emits_each_character_once_complete():
    decoder = StreamDecoder(StreamDecoder.spellings(SINGLE_BYTE_RANKS))
    ref_decoder = codecs.getincrementaldecoder("utf-8")()
    for byte in "aé日😀z".encode():
        assert decoder.feed(np.array([byte])) == ref_decoder.decode(bytes([byte]))
    rng = Random(1)
    for _ in range(300):
        # Synthetic malformed UTF-8.
        data = bytes(rng.choices(b"a\x80\x9f\xa0\xbf\xc0\xc3\xe0\xed\xf0\xf4\xff", k=6))
        chunks = [decoder.feed(np.array([byte])) for byte in data]
        assert "".join(chunks) + decoder.finish() == data.decode(errors="replace")


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None)],
        [*edge_case_rows(), (9, "a" * 20_000 + " it's  <|endoftext|>\n\n 12")],
    ],
    ids=len,
)
def test_round_trip_handles_edge_cases_and_empty_input(spark, tokenizer, rows):
    ref_encode = reference_encoder(tokenizer.ranks, tokenizer.pattern)
    actual_df = decode(encode(documents(spark, rows), tokenizer), tokenizer)
    assert_same_rows(
        actual_df,
        [
            (doc_id, ref_encode(text), len(ref_encode(text)) // 4, text or "")
            for doc_id, text in rows
        ],
    )


def test_decode_handles_null_and_unknown_token_ids(spark, tokenizer):
    tokens_df = make_df(spark, [(None,), (b"\xff" * 4,)], "token_ids binary")
    assert collect_tuples(decode(tokens_df, tokenizer).select("text")) == [
        ("",),
        ("�",),
    ]
