"""A corpus search index that is built and queried without shuffling postings.

The index is partitioned by document. Each size-bounded shard has its own vocabulary and treap, so even a term that
occurs in every document causes no skew. Document impacts are query-independent and stored in the index. Term weights
are computed at query time from the document frequencies of all shards.

Queries are broadcast in size-bounded blocks. Each shard returns at most k documents per query, and each task carries
its top scores from one shard to the next to prune the search.
"""

import json
import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    make_valid_utf8,
    monotonically_increasing_id,
    size,
)

from betaloom.errors import MissingTableError
from betaloom.filesystem import Location
from betaloom.llm import varbytes
from betaloom.llm.batches import (
    LARGE_ROW_PARQUET_OPTIONS,
    slice_batches,
    flatten_texts,
    lengths_to_offsets,
    mark_run_starts,
    split_at_spaces,
)
from betaloom.llm.corpus import null_to_empty
from betaloom.llm.search.descent import TopKSearch, QueryTerms
from betaloom.llm.search.treap import K2Treap
from betaloom.operators.ranking import first_n_per_group
from betaloom.runtime import materialize, create_scratch_folder, create_local_df

SHARD_BYTES = 12 << 20

# Size limit for a query block's terms and requested results. A block may exceed it by one query.
BLOCK_BYTES = 8 << 20

# Limit on the term-document pairs in a batch of queries searched together. A batch may exceed it by one query.
MAX_SEARCH_CELLS = 1 << 21

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else 0x20 for byte in range(256)
).lower()

# ``terms`` is the space-separated vocabulary in row order. ``holders`` (document frequency) and ``ceilings`` (maximum
# treap value) store one packed integer per row.
_SHARD_SCHEMA = "doc_ids array<bigint>, terms string, holders binary, ceilings binary, impacts array<bigint>, treap binary"
_HIT_SCHEMA = "query bigint, doc_id bigint, score bigint"
_MANIFEST_FILE = "_index.json"


class BM25Params(NamedTuple):
    """BM25 parameters: ``saturation`` is ``k1`` in tenths, and ``length_share`` is ``b`` as a percentage."""

    saturation: int = 20
    length_share: int = 50


def _normalize_texts(texts: pa.StringArray) -> tuple[bytes, np.ndarray]:
    """Normalize and concatenate texts, prefixing each with a space. Return the buffer and the text offsets."""
    buffer, offsets = flatten_texts(pc.binary_join_element_wise("", texts, " "))
    return buffer.translate(_NORMALIZATION_TABLE), offsets


def _corpus_size(texts: DataFrame) -> tuple[int, int]:
    """Return the number of documents with at least one token and the total token count."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SHARD_BYTES):
            buffer, offsets = _normalize_texts(batch["text"])
            is_space = np.frombuffer(buffer, np.uint8) == 0x20
            doc_lengths = np.diff(
                np.searchsorted(np.flatnonzero(is_space[:-1] > is_space[1:]), offsets)
            )
            yield pa.record_batch(
                {
                    "documents": [np.count_nonzero(doc_lengths)],
                    "terms": [doc_lengths.sum()],
                }
            )

    totals = (
        texts.select("text")
        .mapInArrow(count_tokens, "documents bigint, terms bigint")
        .groupBy()
        .sum()
        .first()
    )
    return totals[0] or 0, totals[1] or 0


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(permutation)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def _build_shard(
    batch: pa.RecordBatch, documents: int, total_tokens: int, scoring: BM25Params
) -> Iterator[pa.RecordBatch]:
    """Build a shard, sorting terms by frequency and documents by length (both descending) to cluster similar cells."""
    buffer, offsets = _normalize_texts(batch["text"])
    terms, token_ids, token_starts = split_at_spaces(buffer)
    if not len(terms):
        return
    doc_lengths = np.diff(np.searchsorted(token_starts, offsets))
    doc_indices = np.repeat(np.arange(len(batch)), doc_lengths)
    postings, term_freqs = np.unique(doc_indices << 32 | token_ids, return_counts=True)
    posting_docs = postings >> 32
    posting_terms = postings & 0xFFFFFFFF

    b_pct = scoring.length_share
    norms = np.array(
        [
            100 - b_pct + b_pct * length * documents // total_tokens
            for length in doc_lengths.tolist()
        ]
    )
    posting_impacts = (
        10**9
        * term_freqs
        // (1000 * term_freqs + scoring.saturation * norms[posting_docs])
    )
    is_used = np.bincount(posting_impacts) > 0
    impact_ranks = (np.cumsum(is_used) - 1)[posting_impacts]
    doc_freqs = np.bincount(posting_terms)
    max_ranks = np.zeros(len(terms), np.int64)
    np.maximum.at(max_ranks, posting_terms, impact_ranks)

    term_order = np.argsort(-doc_freqs, kind="stable")
    doc_order = np.argsort(-doc_lengths, kind="stable")
    shard = {
        "doc_ids": batch["doc_id"].take(doc_order[: np.count_nonzero(doc_lengths)]),
        "terms": terms.take(term_order),
        "impacts": pa.array(np.flatnonzero(is_used)),
    }
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(items)], items)
        for name, items in shard.items()
    }
    yield pa.record_batch(
        {
            "doc_ids": list_columns["doc_ids"],
            "terms": pc.binary_join(list_columns["terms"], " "),
            "holders": [varbytes.pack(doc_freqs[term_order])],
            "ceilings": [varbytes.pack(max_ranks[term_order])],
            "impacts": list_columns["impacts"],
            "treap": [
                K2Treap.of(
                    _invert_permutation(term_order)[posting_terms],
                    _invert_permutation(doc_order)[posting_docs],
                    impact_ranks,
                ).to_bytes()
            ],
        }
    )


class _QueryBlock(NamedTuple):
    """A block of queries. ``offsets`` delimits each query's distinct ``terms``, stored as indices into ``vocabulary``."""

    keys: np.ndarray
    offsets: np.ndarray
    terms: np.ndarray
    vocabulary: pa.StringArray


def _build_query_blocks(queries: DataFrame, wanted: int) -> Iterator[_QueryBlock]:
    def build_block(terms_by_query: dict[int, list[bytes]]) -> _QueryBlock:
        terms = pa.array(terms_by_query.values(), pa.list_(pa.string()))
        keys = np.array([*terms_by_query])
        encoded = terms.values.dictionary_encode()
        return _QueryBlock(
            keys,
            terms.offsets.to_numpy(),
            encoded.indices.to_numpy(),
            encoded.dictionary,
        )

    terms_by_query, size_bytes = {}, 0
    for key, text in queries.select("query", "text").toLocalIterator():
        if terms := sorted(set(text.encode().translate(_NORMALIZATION_TABLE).split())):
            terms_by_query[key] = terms
            size_bytes += sum(map(len, terms)) + 8 * (len(terms) + wanted)
        if size_bytes >= BLOCK_BYTES:
            yield build_block(terms_by_query)
            terms_by_query, size_bytes = {}, 0
    if terms_by_query:
        yield build_block(terms_by_query)


def _lookup_term_rows(
    vocabulary: pa.StringArray, shard: pa.StructScalar
) -> tuple[np.ndarray, int]:
    """Return each term's row index in the shard (-1 if absent) and the shard's row count."""
    vocab_indices = (
        pc.index_in(pc.split_pattern(shard["terms"], " ").values, vocabulary)
        .fill_null(-1)
        .to_numpy()
    )
    rows = np.full(len(vocabulary), -1)
    matched_rows = np.flatnonzero(vocab_indices >= 0)
    rows[vocab_indices[matched_rows]] = matched_rows
    return rows, len(vocab_indices)


def _search_shard(
    shard: pa.StructScalar,
    block: _QueryBlock,
    weights: np.ndarray,
    top_scores: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's best hits in the shard that enter or tie its running top k. Update ``top_scores`` in place."""
    rows, row_count = _lookup_term_rows(block.vocabulary, shard)
    treap = K2Treap.from_bytes(memoryview(shard["treap"].as_buffer()))
    doc_ids = shard["doc_ids"].values
    impacts = shard["impacts"].values.to_numpy()
    k = top_scores.shape[1]
    max_impacts = impacts[varbytes.unpack(shard["ceilings"].as_py(), row_count)]
    doc_id_ranks = _invert_permutation(
        pc.sort_indices(doc_ids, null_placement="at_start").to_numpy().astype(np.int64)
    )

    batch_starts = np.flatnonzero(
        mark_run_starts(
            block.offsets[:-1].astype(np.int64) * len(doc_ids) // MAX_SEARCH_CELLS
        )
    )
    for start, end in pairwise([*batch_starts, len(block.keys)]):
        terms = block.terms[block.offsets[start] : block.offsets[end]]
        query_indices = np.repeat(
            np.arange(end - start), np.diff(block.offsets[start : end + 1])
        )
        is_scorable = (rows[terms] >= 0) & (weights[terms] > 0)
        terms = terms[is_scorable]
        query_terms = QueryTerms(
            query_indices[is_scorable],
            rows[terms],
            weights[terms],
            max_impacts[rows[terms]],
        )
        scores = TopKSearch(
            treap, impacts, len(doc_ids), query_terms, top_scores[start:end]
        ).run()
        top_scores[start:end] = np.partition(
            np.hstack([scores, top_scores[start:end]]), -k
        )[:, -k:]

        queries, columns = np.nonzero(scores)
        order = np.lexsort([doc_id_ranks[columns], -scores[queries, columns], queries])
        order = order[
            np.arange(len(order)) - lengths_to_offsets(np.bincount(queries))[queries]
            < k
        ]
        queries, columns = queries[order], columns[order]
        hits = [
            block.keys[start + queries],
            doc_ids.take(columns),
            scores[queries, columns],
        ]
        yield pa.record_batch(hits, ["query", "doc_id", "score"])


class SearchIndex:
    """A search index stored as a folder of shards, plus a manifest that is written last and records the document count.

    Opening a partially built index or one with missing files raises an error, since its rankings would be incorrect.
    """

    def __init__(self, spark: SparkSession, folder: str):
        if not (manifest := (Location(spark, folder) / _MANIFEST_FILE).read_text()):
            raise MissingTableError(f"There is no complete search index at {folder}")
        self.spark = spark
        self.shards = spark.read.schema(_SHARD_SCHEMA).parquet(folder)
        self.documents = json.loads(manifest)["documents"]
        if (
            actual_count := self.shards.agg(F.sum(size("doc_ids"))).first()[0] or 0
        ) != self.documents:
            raise MissingTableError(
                f"The search index at {folder} has {actual_count} documents instead of {self.documents}"
            )

    @staticmethod
    def is_at(folder: Location) -> bool:
        return (folder / _MANIFEST_FILE).exists()

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        scoring: BM25Params = BM25Params(),
        shard_bytes: int = SHARD_BYTES,
    ) -> "SearchIndex":
        """Index all terms in ``docs``, writing to a new ``folder`` or to scratch space by default.

        Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Rows with null or empty
        text are excluded from corpus statistics and results. Texts are never truncated or split across shards. Rows
        are not deduplicated, even if they share an ID. An empty input produces an index that returns no results.
        """
        spark = docs.sparkSession
        folder = folder or create_scratch_folder(spark, "search").uri
        texts = docs.select(
            docs["doc_id"].cast("bigint"),
            make_valid_utf8(null_to_empty("text")).alias("text"),
        )
        documents, total_tokens = _corpus_size(texts)

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "text", shard_bytes):
                yield from _build_shard(batch, documents, total_tokens, scoring)

        texts.mapInArrow(index_partition, _SHARD_SCHEMA).write.options(
            **LARGE_ROW_PARQUET_OPTIONS
        ).parquet(folder, compression="zstd")
        manifest = {"documents": documents, "terms": total_tokens, **scoring._asdict()}
        (Location(spark, folder) / _MANIFEST_FILE).write_text(json.dumps(manifest))
        return cls(spark, folder)

    def search(self, items: DataFrame, wanted: int = 50) -> DataFrame:
        """Return the top ``wanted`` documents for each (``item_id``, ``text``) row, with 1-based rank, doc_id and score.

        Each distinct query term counts once, regardless of text length. Only positive scores are returned, with ties
        broken by ascending ``doc_id``, nulls first. Items without terms return no rows; duplicates each get results.
        """
        text = make_valid_utf8(null_to_empty(items["text"])).alias("text")
        queries = materialize(
            items.select("item_id", text, monotonically_increasing_id().alias("query"))
        )
        block_results = [
            self._answer(block, wanted)
            for block in _build_query_blocks(queries, wanted)
        ]
        ranked_df = reduce(
            DataFrame.union,
            block_results,
            create_local_df(self.spark, [], f"{_HIT_SCHEMA}, rank int"),
        )
        return ranked_df.join(queries.drop("text"), "query").select(
            "item_id", "rank", "doc_id", "score"
        )

    def _weights(self, vocabulary: pa.StringArray) -> np.ndarray:
        """Return each term's inverse document frequency (IDF), scaled by 1000."""
        broadcast_vocab = self.spark.sparkContext.broadcast(vocabulary)

        def read_doc_freqs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in (row for batch in batches for row in batch.to_struct_array()):
                rows, row_count = _lookup_term_rows(broadcast_vocab.value, shard)
                terms = np.flatnonzero(rows >= 0)
                doc_freqs = varbytes.unpack(shard["holders"].as_py(), row_count)
                yield pa.record_batch(
                    {"term": terms, "holders": doc_freqs[rows[terms]].astype(np.int64)}
                )

        doc_freqs_df = self.shards.select("terms", "holders").mapInArrow(
            read_doc_freqs, "term bigint, holders bigint"
        )
        totals = doc_freqs_df.groupBy("term").sum("holders").toArrow()
        weights = np.zeros(len(vocabulary), np.int64)
        broadcast_vocab.destroy()
        for term, doc_freq in zip(*totals.to_pydict().values()):
            weights[term] = math.floor(
                1000 * math.log((2 * self.documents + 2) / (2 * doc_freq + 1))
            )
        return weights

    def _answer(self, block: _QueryBlock, wanted: int) -> DataFrame:
        broadcast_block = self.spark.sparkContext.broadcast(
            (tuple(block), self._weights(block.vocabulary))
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            queries = _QueryBlock(*broadcast_block.value[0])
            weights = broadcast_block.value[1]
            top_scores = np.zeros((len(queries.keys), wanted), np.int64)
            for shard in (row for batch in batches for row in batch.to_struct_array()):
                yield from _search_shard(shard, queries, weights, top_scores)

        hits_df = self.shards.drop("holders").mapInArrow(search_partition, _HIT_SCHEMA)
        ranked_df = materialize(
            first_n_per_group(hits_df, ["query"], [desc("score"), "doc_id"], wanted)
        )
        broadcast_block.destroy()
        return ranked_df
