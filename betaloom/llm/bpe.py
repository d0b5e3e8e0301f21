"""Byte-level BPE encoding based on a trie of distinct words.

Removing the last token of an encoding gives the encoding of the remaining bytes, so it is enough to compute the last
token of each prefix. This is the unique token that is a suffix of that prefix and is compatible with the preceding
token, meaning that BPE does not merge across their boundary (Berglund and van der Merwe 2023, "Formalizing BPE
tokenization"). Each task builds a trie of its distinct words and traverses it depth first, so shared prefixes are
encoded only once. No shuffle is required.
"""

import json
from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Regex, pre_tokenizers

from betaloom.errors import BetaloomError
from betaloom.llm.batches import slice_batches, lengths_to_offsets
from betaloom.llm.corpus import null_to_empty

# Pre-tokenization regex used by byte-level tokenizers.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Size limits: bytes of text per word deduplication batch, words per trie, and bytes of text per processing slice.
LEXICON_BYTES = 32 << 20
MAX_TRIE_WORDS = 10_000
SLICE_BYTES = 1 << 20
MAX_CACHED_PAIRS = 300_000
NO_MERGE_RANK = 1 << 62


class Vocabulary(NamedTuple):
    """Token bytes indexed by id, merge pairs in priority order, and special token ids."""

    tokens: list[bytes]
    merges: list[tuple[int, int]]
    special: dict[str, int]


def load_vocabulary(path: str) -> Vocabulary:
    """Load a byte-level BPE file in ``tokenizers`` format. Raise ``BetaloomError`` for other tokenizer types."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += [
        model.get(name) for name in ("dropout", "end_of_word_suffix", "ignore_merges")
    ]
    unsupported += [
        token[name]
        for token in added_tokens
        for name in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise BetaloomError(f"{path} is not a plain byte-level BPE tokenizer")

    # The file stores printable Latin-1 bytes as is and maps all other bytes to code points starting at 256.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    to_byte = dict(enumerate(sorted(set(range(256)).difference(printable)), 256))
    ids = model["vocab"]
    special = {token["content"]: token["id"] for token in added_tokens}
    tokens = {
        token: name.translate(to_byte).encode("latin-1")
        for name, token in ids.items()
        if name not in special
    }
    tokens |= {token: name.encode() for name, token in special.items()}
    merge_pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return Vocabulary(
        [tokens.get(token, b"") for token in range(max(tokens) + 1)],
        [(ids[left], ids[right]) for left, right in merge_pairs],
        special,
    )


class TrieEncoder:
    """Trie-based BPE encoder for sets of words. ``prefixes`` counts the prefixes processed so far."""

    def __init__(self, vocabulary: Vocabulary):
        tokens = self.tokens = vocabulary.tokens
        ids = {data: token for token, data in enumerate(tokens)}
        self.ranks = {pair: rank for rank, pair in enumerate(vocabulary.merges)}
        self.ids = {data: token for data, token in ids.items() if len(data) == 1}
        self.made_by: list[tuple[int, int, int]] = [
            (-1, token, token) for token in range(len(tokens))
        ]
        for rank, (left, right) in enumerate(vocabulary.merges):
            # Skip unreachable merges, whose input tokens can never be adjacent.
            if (
                tokens[left] in self.ids
                and tokens[right] in self.ids
                and self._stay_apart(left, right, rank)
            ):
                data = tokens[left] + tokens[right]
                self.ids[data], self.made_by[ids[data]] = ids[data], (rank, left, right)
        self.longest: dict[bytes, int] = {
            data[-3:]: len(data) for data in sorted(self.ids, key=len)
        }
        self.known_pairs: dict[int, bool] = {}
        self.prefixes = 0

    def _stay_apart(
        self, left: int, right: int, rank_limit: int = NO_MERGE_RANK
    ) -> bool:
        """Return True if no merge with a rank below ``rank_limit`` crosses the boundary between two adjacent tokens.

        Unwinds the merges that produced the tokens in reverse order.
        """
        while self.ranks.get((left, right), NO_MERGE_RANK) >= rank_limit:
            (left_rank, _, left_end), (right_rank, right_start, _) = (
                self.made_by[left],
                self.made_by[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_end, left_rank
            elif right_rank >= 0:
                # BPE applies equal-rank merges leftmost first, so a tie also crosses the token boundary.
                right, rank_limit = right_start, right_rank + 1
            else:
                return True
        return False

    def _last_token(self, prefix: bytes, depth: int, last_tokens: list[int]) -> int:
        """Return the last token of the first ``depth`` bytes, given the last token of every shorter prefix."""
        ids, pair_cache = self.ids, self.known_pairs
        max_length = (
            self.longest.get(prefix[depth - 3 : depth], 2) if depth > 2 else depth
        )
        for start in range(max(depth - max_length, 0), depth - 1):
            token = ids.get(prefix[start:depth])
            if token is None:
                continue
            if not start:
                return token
            pair_key = last_tokens[start] << 32 | token
            is_compatible = pair_cache.get(pair_key)
            if is_compatible is None:
                is_compatible = pair_cache[pair_key] = self._stay_apart(
                    last_tokens[start], token
                )
            if is_compatible:
                return token
        return ids[prefix[depth - 1 : depth]]

    def encode(self, words: Sequence[bytes]) -> list[list[int]]:
        """Return the token ids for each word. The words must be distinct."""
        if len(self.known_pairs) > MAX_CACHED_PAIRS:
            self.known_pairs.clear()
        encodings: list[list[int]] = [[] for _ in words]
        last_tokens = [-1]
        stack = [(0, child) for child in _build_trie(words).children.values()]
        while stack:
            parent_depth, node = stack.pop()
            del last_tokens[parent_depth + 1 :]
            for depth in range(parent_depth + 1, node.depth + 1):
                last_tokens.append(self._last_token(node.word, depth, last_tokens))
            self.prefixes += node.depth - parent_depth
            if node.ends is not None:
                encoding, depth = encodings[node.ends], node.depth
                while depth:
                    encoding.append(last_tokens[depth])
                    depth -= len(self.tokens[last_tokens[depth]])
                encoding.reverse()
            stack += [(node.depth, child) for child in node.children.values()]
        return encodings


@dataclass(slots=True)
class _TrieNode:
    """Trie node for the prefix ``word[:depth]``. ``ends`` is the index of the word that ends here, if any."""

    word: bytes
    depth: int
    children: dict
    ends: int | None = None


def _build_trie(words: Sequence[bytes]) -> _TrieNode:
    """Build a path-compressed trie (radix tree), so that the node count is independent of word length."""
    root = _TrieNode(b"", 0, {})
    for word_index, word in enumerate(words):
        node = root
        while (depth := node.depth) < len(word):
            child = node.children.get(first_byte := word[depth])
            if child is None:
                child = _TrieNode(word, len(word), {})
            elif not word.startswith(child.word[depth : child.depth], depth):
                while depth < len(word) and word[depth] == child.word[depth]:
                    depth += 1
                child = _TrieNode(word, depth, {child.word[depth]: child})
            node.children[first_byte] = child
            node = child
        node.ends = word_index
    return root


class _TextEncoder:
    def __init__(self, vocabulary: Vocabulary):
        self.trie = TrieEncoder(vocabulary)
        self.tokens = pa.array(vocabulary.tokens, pa.binary())
        self.special = vocabulary.special
        self.pattern = regex.compile(WORD_PATTERN)
        self.library_pattern = pre_tokenizers.Split(Regex(WORD_PATTERN), "isolated")
        special_pattern = "|".join(
            map(regex.escape, sorted(self.special, key=len, reverse=True))
        )
        self.split_at_special = regex.compile(f"({special_pattern or '(?!)'})").split

    def _plain_words(self, text: str) -> list[str]:
        # Regex engines disagree on recently added Unicode letters. Python reports those as unprintable, so fall back
        # to the slower tokenizers engine, which the tokenizer file was built for.
        if text.isascii() or all(map(str.isprintable, text.split())):
            return self.pattern.findall(text, concurrent=False)
        return [word for word, _ in self.library_pattern.pre_tokenize_str(text)]

    def _words(self, text: str) -> list[str]:
        if not any(name in text for name in self.special):
            return self._plain_words(text)
        parts = self.split_at_special(text)
        return [
            word
            for part in parts
            for word in ([part] if part in self.special else self._plain_words(part))
        ]

    def _lexicon(self, word_to_id: dict[str, int]) -> pa.ListArray:
        """Return each word's token ids, indexed by word id. Words are sorted to maximize prefix sharing per trie."""
        words = sorted(word_to_id)
        ids = array("i")
        lengths = array("i")
        for start in range(0, len(words), MAX_TRIE_WORDS):
            chunk = words[start : start + MAX_TRIE_WORDS]
            for word, encoding in zip(
                chunk, self.trie.encode([word.encode() for word in chunk])
            ):
                tokens = [self.special[word]] if word in self.special else encoding
                ids.extend(tokens)
                lengths.append(len(tokens))
        indices = np.argsort(
            np.fromiter(map(word_to_id.get, words), np.int64, len(words))
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), np.array(ids, np.int32)
        ).take(indices)

    def encode(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
        """Yield each slice of the batch with the token ids of its texts."""
        word_to_id = defaultdict(count().__next__)
        slices = []
        for batch_slice in slice_batches([batch], "text", SLICE_BYTES):
            texts = map(self._words, batch_slice["text"].to_pylist())
            slices.append(
                (
                    batch_slice,
                    [
                        np.fromiter(map(word_to_id.__getitem__, words), np.int32)
                        for words in texts
                    ],
                )
            )
        lexicon = self._lexicon(word_to_id)
        for batch_slice, texts in slices:
            word_tokens = lexicon.take(np.concatenate(texts))
            offsets = word_tokens.offsets.take(
                lengths_to_offsets([len(words) for words in texts])
            )
            yield batch_slice, pa.ListArray.from_arrays(offsets, word_tokens.values)


def _decode_tokens(ids: pa.ListArray, tokens: pa.BinaryArray) -> pa.StringArray:
    flat_ids = ids.flatten()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(tokens))),
        flat_ids,
        None,
    )
    offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    texts = pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens.take(valid_ids).fill_null(b"")), b""
    )
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, plus the ``decoded`` text if ``round_trip`` is set.

    Null or empty text produces no ids. Special tokens that appear in the text are mapped to their ids, but none are
    added automatically. Long texts and words are never truncated.
    """
    vocabulary_broadcast = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches, "text", LEXICON_BYTES):
            encoder = encoder or _TextEncoder(Vocabulary(*vocabulary_broadcast.value))
            for batch_slice, ids in encoder.encode(batch):
                decoded = (
                    {"decoded": _decode_tokens(ids, encoder.tokens)}
                    if round_trip
                    else {}
                )
                yield pa.record_batch(
                    {"doc_id": batch_slice["doc_id"], "ids": ids} | decoded
                )

    texts = docs.select(
        docs["doc_id"].cast("bigint"),
        make_valid_utf8(null_to_empty("text")).alias("text"),
    )
    return texts.mapInArrow(
        encode_batches,
        "doc_id bigint, ids array<int>" + ", decoded string" * round_trip,
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``ids`` for each row, including special tokens.

    Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    tokens_broadcast = encoded.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(tokens_broadcast.value, pa.binary())
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": _decode_tokens(batch["ids"], tokens),
                }
            )

    df = encoded.select(
        encoded["doc_id"].cast("bigint"), encoded["ids"].cast("array<int>")
    )
    return df.mapInArrow(decode_batches, "doc_id bigint, text string")
