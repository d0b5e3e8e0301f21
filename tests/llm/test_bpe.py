import json
import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from betaloom.errors import BetaloomError
from betaloom.llm import bpe
from betaloom.llm.queries import TOKENIZER_FILE, token_report
from tests.llm.corpus_cases import (
    assert_rows,
    documents,
    make_edge_case_documents,
    read_sample_documents,
    sha256,
    write_corpus,
)

EDGE_CASE_TEXTS = [
    "It's they're we'LL I'd 'twas  two  spaces \n\n\n tabs\t\tend  ",
    "a<|endoftext|><|endoftext|> b <|endoftext| <|endoftext|>",
    "1234567890 ½ ²³ ٣ 3.14e-10 \x1c\x1f\x85\u200b\ufeff",
    "new letters a\u088fb \U00010d4a's \U000323b0's 1\U00011de02",
    "-" * 333 + "=" * 129 + " " * 70 + "ÃÂ" * 40,
]


@pytest.fixture(scope="module")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE)


def reference_token_rows(tokenizer_file, rows):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        yield doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(decoded)


def test_encoding_matches_huggingface_on_edge_cases(spark, tmp_path, tokenizer_file):
    rows = [*enumerate(EDGE_CASE_TEXTS), *make_edge_case_documents()]
    assert_rows(
        token_report(spark, write_corpus(tmp_path, rows)),
        reference_token_rows(tokenizer_file, rows),
    )


def test_encoding_matches_huggingface_on_sample(spark, sample_dir, tokenizer_file):
    assert_rows(
        token_report(spark, sample_dir),
        reference_token_rows(tokenizer_file, read_sample_documents(sample_dir)),
    )


def test_trie_encoder_matches_pairwise_merging(tokenizer_file):
    vocabulary = bpe.load_vocabulary(tokenizer_file)
    rng = random.Random(0)
    token_to_id = {token: token_id for token_id, token in enumerate(vocabulary.tokens)}
    merge_ranks = {
        (vocabulary.tokens[a], vocabulary.tokens[b]): rank
        for rank, (a, b) in enumerate(vocabulary.merges)
    }

    def encode_pairwise(word):
        parts = [bytes([byte]) for byte in word]
        while candidates := [
            (merge_ranks[pair], i)
            for i, pair in enumerate(zip(parts, parts[1:]))
            if pair in merge_ranks
        ]:
            i = min(candidates)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [token_to_id[part] for part in parts]

    words = {
        b"".join(rng.choices(vocabulary.tokens[:-1], k=rng.randint(1, 3)))
        for _ in range(8000)
    }
    words |= {
        bytes(rng.choices(pair, k=rng.randint(1, 20)))
        for pair in (b"ab", b"01", b".-", b"es") * 1000
    }
    words = list(
        words | {bytes([byte]) * count for byte in b"ao0.=-*!\n" for count in range(70)}
    )
    assert bpe.TrieEncoder(vocabulary).encode(words) == [
        encode_pairwise(word) for word in words
    ]


def test_shared_prefix_is_encoded_once(tokenizer_file):
    encoder = bpe.TrieEncoder(bpe.load_vocabulary(tokenizer_file))
    encoder.encode([b"international", b"inter", b"internet", b"into"])
    assert encoder.prefixes == len("international") + len("et") + len("o")


def test_decode_round_trips_and_handles_invalid_ids(spark, tokenizer_file):
    vocabulary = bpe.load_vocabulary(tokenizer_file)
    rows = [*enumerate(EDGE_CASE_TEXTS), (9, None)]
    encoded_df = bpe.encode(documents(spark, rows).coalesce(1), vocabulary)
    assert_rows(
        bpe.decode(encoded_df, vocabulary),
        [(doc_id, text or "") for doc_id, text in rows],
    )

    incomplete_utf8_id = vocabulary.tokens.index(b"\xc3")
    invalid_df = spark.createDataFrame(
        [(1, None), (2, [64, None, -1, 10**6, incomplete_utf8_id])],
        "doc_id long, ids array<int>",
    )
    assert_rows(bpe.decode(invalid_df, vocabulary), [(1, ""), (2, "a\ufffd")])


def test_rejects_unsupported_tokenizer(tmp_path, tokenizer_file):
    spec = json.loads(Path(tokenizer_file).read_text()) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "lower.json").write_text(json.dumps(spec))
    with pytest.raises(BetaloomError):
        bpe.load_vocabulary(str(tmp_path / "lower.json"))
