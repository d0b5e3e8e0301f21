import io
import os
import shutil
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from betaloom.errors import BetaloomError, MissingTableError, VerificationError
from betaloom.filesystem import Location
from betaloom.llm import varbytes
from betaloom.llm.queries import TOKENIZER_FILE, token_file_report
from betaloom.llm.token_files import encoder
from betaloom.llm.token_files.dataset import (
    read_manifest,
    read_token_files,
    write_token_files,
)
from betaloom.llm.token_files.layout import (
    Block,
    serialize_block,
    ranks_checksum,
    read_blocks,
)
from tests.llm.corpus_cases import (
    assert_rows,
    documents,
    make_edge_case_documents,
    generate_prose,
    read_sample_documents,
    sha256,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    "\N{EM SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "\x85",
    "\x1c",
    "a",
    "é",
    "à",
]
EDGE_CASE_FRAGMENTS += [
    "ß",
    "7",
    "'s",
    "'",
    ".",
    ",",
    "?!",
    "<|endoftext|>",
    "<|",
    "中",
    "😀",
    "\x00",
    " the",
]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def word_encoder(tokenizer_file):
    return encoder.WordEncoder(encoder.load_tokenizer_definition(tokenizer_file))


def test_control_bytes_precede_data_bytes():
    packed = varbytes.pack(np.array([1, 0x0302, 0x060504, 0x0A090807, 255]))
    assert list(packed) == [0b11_10_01_00, 0, *range(1, 11), 255, 0, 0, 0]


@given(
    st.lists(
        st.integers(0, 2**32 - 1)
        | st.sampled_from([255, 256, 65535, 65536, 2**24 - 1, 2**24])
    )
)
def test_pack_unpack_round_trip(numbers):
    assert (
        varbytes.unpack(
            varbytes.pack(np.array(numbers, np.int64)), len(numbers)
        ).tolist()
        == numbers
    )


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(word_encoder, library_ids, texts):
    ids, offsets = word_encoder.encode(pa.array(texts, pa.string()))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(library_ids, texts)
    )


def test_word_cache_eviction_does_not_change_token_ids(
    word_encoder, library_ids, monkeypatch
):
    monkeypatch.setattr(encoder, "REMEMBERED_WORDS", 50)
    for seed in (1, 2, 1):
        assert word_encoder.encode(pa.array([generate_prose(seed, 200)]))[
            0
        ].tolist() == library_ids(generate_prose(seed, 200))
        assert len(word_encoder.places) <= 203


def test_report_matches_reference_tokenizer_on_sample(spark, sample_dir, library_ids):
    encoded = [
        (doc_id, [*library_ids(text), 2])
        for doc_id, text in sorted(read_sample_documents(sample_dir))
    ]
    starts = accumulate((len(ids) for _, ids in encoded), initial=0)
    checksums = (zlib.crc32(np.array(ids, "<u4").tobytes()) for _, ids in encoded)
    expected = [
        (doc_id, start, len(ids), crc)
        for (doc_id, ids), start, crc in zip(encoded, starts, checksums)
    ]
    assert_rows(token_file_report(spark, sample_dir), expected)


@pytest.fixture(scope="module")
def written(spark, tokenizer_file, tmp_path_factory):
    rows = [
        *make_edge_case_documents(),
        *((-i, generate_prose(i, 40)) for i in range(60)),
        *[(5, "same")] * 30,
    ]
    output_dir = tmp_path_factory.mktemp("tokens") / "out"
    write_token_files(
        documents(spark, rows),
        Location(spark, output_dir),
        tokenizer_file,
        70_000,
        block_text_bytes=2000,
    )
    return rows, output_dir


def test_edge_cases_round_trip_in_doc_id_order_with_contiguous_offsets(
    spark, written, library_ids
):
    rows, output_dir = written
    actual = read_token_files(Location(spark, output_dir)).orderBy("start").collect()
    expected = Counter((doc_id, *library_ids(text), 70_000) for doc_id, text in rows)
    assert Counter((row.doc_id, *row.ids) for row in actual) == expected
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
    assert_rows(
        read_token_files(Location(spark, output_dir), between=(-2, 4)).select("doc_id"),
        [(-2,), (-1,), (0,)],
    )


def test_files_are_readable_without_spark_and_rank_ids_by_frequency(written):
    rows, output_dir = written
    rank_to_id, blocks = np.fromfile(output_dir / "ranks.bin", "<u4"), []
    for path in sorted(output_dir.glob("tokens-*.bin")):
        with path.open("rb") as stream:
            blocks += read_blocks(stream, rank_to_id)
    assert len(blocks) > 10 and sum(len(block.lengths) for block in blocks) == len(rows)
    assert [block.start for block in blocks] == list(
        accumulate((len(block.ids) for block in blocks[:-1]), initial=0)
    )
    token_counts = Counter(np.concatenate([block.ids for block in blocks]).tolist())
    assert rank_to_id.tolist() == sorted(
        token_counts, key=lambda token_id: (-token_counts[token_id], token_id)
    )
    assert (
        sum(path.stat().st_size for path in output_dir.glob("tokens-*.bin"))
        < 1.6 * token_counts.total()
    )


def test_raises_on_missing_dataset_overwrite_or_truncated_file(
    spark, tokenizer_file, tmp_path
):
    docs = documents(spark, [(1, generate_prose(1, 50))])
    output_dir = Location(spark, tmp_path / "out")
    with pytest.raises(MissingTableError):
        read_token_files(output_dir)
    write_token_files(docs, output_dir, tokenizer_file, 2)
    with pytest.raises(BetaloomError, match="exists already"):
        write_token_files(docs, output_dir, tokenizer_file, 2)
    # Truncate the file to simulate corruption.
    (path,) = (tmp_path / "out").glob("tokens-*.bin")
    path.write_bytes(path.read_bytes()[:-3])
    with pytest.raises(PythonException, match="is damaged"):
        read_token_files(output_dir).collect()


def test_detects_bit_flips_truncation_and_rank_table_mismatch():
    rank_to_id = np.array([2, 0, 1], "<u4")
    block = Block(9, pa.array([7, None]), np.array([3, 1]), [0, 1, 2, 2])
    serialized = serialize_block(
        block, np.argsort(rank_to_id), ranks_checksum(rank_to_id)
    )
    assert [
        decoded.ids.tolist()
        for decoded in read_blocks(io.BytesIO(serialized), rank_to_id)
    ] == [block.ids]

    # Corrupt the block by flipping each bit and truncating at each offset.
    flipped = [
        (int.from_bytes(serialized) ^ 1 << bit).to_bytes(len(serialized))
        for bit in range(8 * len(serialized))
    ]
    truncated = [serialized[:end] for end in range(1, len(serialized))]
    for content, ranks in [
        *((content, rank_to_id) for content in flipped + truncated),
        (serialized, rank_to_id[::-1]),
    ]:
        with pytest.raises(VerificationError):
            list(read_blocks(io.BytesIO(content), ranks))


def test_detects_missing_or_reordered_blocks(spark, tokenizer_file, tmp_path):
    output_dir = Location(spark, tmp_path / "out")
    write_token_files(
        documents(spark, [(1, "same"), (2, "same")]),
        output_dir,
        tokenizer_file,
        2,
        block_text_bytes=1,
    )
    (path,) = (tmp_path / "out").glob("tokens-*.bin")
    first, second = (
        half.tobytes() for half in np.split(np.fromfile(path, np.uint8), 2)
    )
    # Simulate corruption by dropping the second block, then by swapping the two.
    for content in (first, second + first):
        path.write_bytes(content)
        with pytest.raises(PythonException, match="lacks the tokens"):
            read_token_files(output_dir).collect()


def test_manifest_records_tokenizer_hash_and_end_id(spark, written, tokenizer_file):
    expected = {
        "tokenizer_sha256": sha256(Path(tokenizer_file).read_bytes()),
        "end_id": 70_000,
    }
    assert read_manifest(Location(spark, written[1])) == expected
