"""Test that token files round-trip exactly the token IDs produced by the tokenizers library."""

import io
import json
import zlib
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import documents, edge_case_rows, random_text
from tests.support.compare import assert_same_rows, values
from tieout.llm import queries
from tieout.llm.corpus import read_table
from tieout.llm.token_encoder import Encoder
from tieout.llm.token_files import read_chunk_index, read_tokens, write_tokens
from tieout.llm.token_planes import encode_chunk, read_chunk
from tieout.llm.tokenizing import (
    respects_word_boundaries,
    preserves_leading_letters,
    resolve_tokenizer_path,
)

EOS_TOKEN_ID = 2
ADDED_TOKEN_DEFAULTS = {"id": 50_257} | dict.fromkeys(
    ["single_word", "lstrip", "rstrip", "normalized", "special"], False
)
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u2003",
    "\u0301",
    "'s",
    "ΟΔΟΣ",
    "İ",
    "12",
    "<|endoftext|>",
    "<|startoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="module")
def library_ids(path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: (
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    )


@pytest.fixture(
    scope="module",
    params=["word_bpe_49k.json", "byte_bpe_50k.json", "with a leading space"],
)
def encoder_and_library(request):
    name = request.param if request.param.endswith(".json") else "byte_bpe_50k.json"
    config = json.loads(resolve_tokenizer_path(name).read_text(encoding="utf-8"))
    if name != request.param:
        config["pre_tokenizer"]["add_prefix_space"] = True
    return Encoder(json.dumps(config)), Tokenizer.from_str(json.dumps(config))


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=40),
    st.sampled_from([1, 8]),
)
def test_chunk_round_trips_token_ids(ids, plane_bits):
    file = io.BytesIO(
        encode_chunk(np.array(ids, np.uint32), plane_bits, level=1) + b"next"
    )
    assert read_chunk(file).tolist() == ids
    assert file.read() == b"next"


def test_read_chunk_rejects_corrupt_data():
    chunk = encode_chunk(np.random.default_rng(0).integers(0, 50_000, 500), 8, level=1)
    # Synthetic corruption: truncated chunk, flipped bit, invalid header and empty input.
    for corrupted in (
        chunk[:-3],
        chunk[:200] + bytes([chunk[200] ^ 1]) + chunk[201:],
        b"JUNK" + chunk[4:],
        b"",
    ):
        with pytest.raises(ValueError, match="chunk"):
            read_chunk(io.BytesIO(corrupted))


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        max_size=4,
    )
)
def test_encoder_matches_library_on_arbitrary_text(encoder_and_library, texts):
    encoder, tokenizer = encoder_and_library
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[offsets[index] : offsets[index + 1]].tolist() for index in range(len(texts))
    ] == expected


@pytest.mark.parametrize(
    "change",
    [
        {
            "normalizer": {
                "type": "Replace",
                "pattern": {"String": "New York"},
                "content": "NY",
            }
        },
        {"added_tokens": [{**ADDED_TOKEN_DEFAULTS, "content": "New York"}]},
        {
            "added_tokens": [
                {**ADDED_TOKEN_DEFAULTS, "content": "<sep>", "rstrip": True}
            ]
        },
    ],
)
def test_encodes_full_text_when_tokenizer_crosses_word_boundaries(path, change):
    base_config = json.loads(
        resolve_tokenizer_path("byte_bpe_50k.json").read_text("utf-8")
    )
    assert respects_word_boundaries(base_config) and respects_word_boundaries(
        json.loads(path.read_text("utf-8"))
    )
    config_json = json.dumps(base_config | change)
    text = "from New York <sep> and back"
    ids, _ = Encoder(config_json).encode(pa.array([text]))
    assert (
        ids.tolist()
        == Tokenizer.from_str(config_json).encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize(
    "variant", ["as it is", "keeping case", "with a gap", "with an added word"]
)
def test_letter_encoding_matches_library_in_any_context(path, variant):
    config = json.loads(path.read_text("utf-8"))
    if variant == "keeping case":
        config["normalizer"] = None
    if variant == "with a gap":
        config["model"]["merges"] = []
        config["model"]["vocab"]["unused"] = config["model"]["vocab"].pop("e</w>")
    if variant == "with an added word":
        config["added_tokens"].append(
            {**ADDED_TOKEN_DEFAULTS, "id": 49_408, "content": "he."}
        )
    assert preserves_leading_letters(config) == (variant != "with an added word")

    fragments = [
        *EDGE_CASE_FRAGMENTS,
        "",
        "The",
        "re",
        "'",
        ".",
        "<",
        "\u0338",
        "\u212a",
        "é",
        "\x00",
        "\x1c",
        "\x7f",
        "\r\x0b",
        "_",
    ]
    texts = list(map("".join, product(fragments, repeat=3)))
    ids, offsets = Encoder(json.dumps(config)).encode(pa.array(texts))
    expected = Tokenizer.from_str(json.dumps(config)).encode_batch(
        texts, add_special_tokens=False
    )
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        encoding.ids for encoding in expected
    ]


@pytest.mark.parametrize("planes", ["bit", "byte"])
def test_edge_case_rows_round_trip_across_blocks_and_files(
    spark, odd_docs, target, path, library_ids, configure, planes
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", 3)
    write_tokens(odd_docs, target, path, EOS_TOKEN_ID, block_ids=1_000, planes=planes)
    actual = read_tokens(spark, target).orderBy("start").collect()

    expected = [(row[0], library_ids(row[1])) for row in edge_case_rows()]
    assert_same_rows([(row.doc_id, tuple(row.ids)) for row in actual], expected)
    assert [row.doc_id for row in actual] == [None, None, -8, 1, 1, 2, 3, 4, 5, 6, 7, 7]
    assert [row.start for row in actual] == [
        *accumulate((len(row.ids) for row in actual[:-1]), initial=0)
    ]
    assert len(list(Path(target, "data").iterdir())) == 3


def test_chunk_index_supports_random_access_and_ignores_orphan_files(
    spark, target, path, library_ids
):
    rows = [(doc_id, random_text(doc_id, doc_id)) for doc_id in range(30)]
    write_tokens(documents(spark, rows), target, path, EOS_TOKEN_ID, block_ids=64)
    Path(target, "data", "00000000-lost.planes").write_bytes(
        b"what a lost executor left behind"
    )
    expected_tokens = [token for _, text in rows for token in library_ids(text)]

    chunks = read_chunk_index(spark, target).orderBy("file", "byte_offset").collect()
    assert {chunk.n_tokens for chunk in chunks[:-1]} == {64}
    for chunk in chunks:
        chunk_bytes = Path(target, "data", chunk.file).read_bytes()[
            chunk.byte_offset :
        ][: chunk.n_bytes]
        assert (
            read_chunk(io.BytesIO(chunk_bytes)).tolist()
            == expected_tokens[chunk.file_start + chunk.first_token :][:64]
        )
    assert [
        token
        for ids in values(read_tokens(spark, target).orderBy("start"), "ids")
        for token in ids
    ] == expected_tokens


def test_writes_empty_table_and_rejects_existing_output(spark, no_docs, target, path):
    write_tokens(no_docs, target, path, EOS_TOKEN_ID)
    assert read_tokens(spark, target).collect() == []
    with pytest.raises(Exception, match="already exists"):
        write_tokens(no_docs, target, path, EOS_TOKEN_ID)


def test_token_export_matches_library_on_sample_data(spark, sample, library_ids):
    docs = sorted(values(read_table(spark, sample, "documents"), "doc_id", "text"))
    encoded = [np.array(library_ids(text), "<u4") for _, text in docs]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, _), ids, start in zip(docs, encoded, starts)
    ]
    export_df = queries.token_export(spark, sample)
    assert_same_rows(export_df.collect(), expected)
    assert (
        export_df.schema.simpleString()
        == "struct<doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint>"
    )


def test_file_count_scales_with_corpus_size(spark, path, library_ids, target):
    rows = [(doc_id, f"text {doc_id:05d}") for doc_id in range(300)]
    write_tokens(
        documents(spark, rows), target, path, EOS_TOKEN_ID, file_text_bytes=250
    )
    assert len(list(Path(target, "data").iterdir())) == 12
    actual = sorted(values(read_tokens(spark, target), "start", "doc_id", "ids"))
    assert [(doc_id, tuple(ids)) for _, doc_id, ids in actual] == [
        (doc_id, library_ids(text)) for doc_id, text in rows
    ]
