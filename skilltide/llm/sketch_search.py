"""Ranked lexical search using integer BM25 scores and hashed max-sketches.

A term's impact on a document increases with term frequency and decreases with document length.
Each document's impacts are summarized in a byte array: a term hashes to two cells, and each cell
stores the largest impact mapped to it, rounded up. The smaller of a term's two cells is therefore
never below its impact, so looking up a batch of queries gives an upper bound on every score. Documents
are scored exactly in descending order of that bound, until it drops below the current k-th best
score. The result is identical to exhaustive scoring.

The index has one row per document and no posting lists, so frequent terms do not become hot keys. Only
partial term counts and each task's top k documents per query are shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.llm.steps import stored
from skilltide.llm.texts import (
    clean_text,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    iter_text_slices,
    split_words,
    to_utf8_buffers,
)
from skilltide.operators.ranking import top_k_per_group

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Sketch width is the smallest power of two that provides this many cells per distinct term.
CELLS_PER_TERM = 4
# Maximum measured size of a query block sent to the tasks. A larger query is sent on its own.
BLOCK_BYTES = 16 << 20

# Impacts range up to one million and are quantized to one-byte cells with this step size.
_QUANTIZATION_STEP = -(-1_000_000 // 255)
_SLICE_BYTES = 8 << 20
# Approximate number of query terms, and of (term, document) pairs, that a task looks up at once.
_BATCH_TERMS, _BATCH_LOOKUPS = 8192, 8 << 20
_INDEX_SCHEMA = "doc_id long, sketch binary, terms string, impacts array<int>"


class SearchIndex(NamedTuple):
    """Per-document ``sketch``, distinct ``terms`` and ``impacts`` in ``documents``, plus per-term ``weights``."""

    documents: DataFrame
    weights: DataFrame


class _Postings(NamedTuple):
    """One entry per distinct (text, term) pair, sorted by text. ``lengths`` holds each text's total token count."""

    vocabulary: pa.Array
    text: np.ndarray
    term: np.ndarray
    frequency: np.ndarray
    lengths: np.ndarray


def build_index(
    docs: DataFrame,
    k1_tenths: int = 20,
    b_percent: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SearchIndex:
    """Build a search index over the full texts in ``docs``. Ids must be integers; other columns are ignored.

    Terms are matches of ``TERM_PATTERN`` with ASCII letters lowercased. Given N documents with at least
    one term and L tokens in total, a term with document frequency df has weight
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``. With term frequency tf in a document of n tokens, its impact is
    ``10^9 * tf div (1000 * tf + k1_tenths * m)``, where ``m = 100 - b_percent + b_percent * n * N div L``.

    Null and empty texts have no terms. Duplicate rows are counted and returned separately. Documents with
    a null id contribute to corpus statistics but are not searchable. Empty input produces an empty index.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), clean_text(text_col).alias("text")
    )
    partial_counts = texts.select("text").mapInArrow(
        _count_terms, "term string, n_documents long, n_occurrences long"
    )
    counts = stored(
        partial_counts.groupBy("term").agg(
            *(F.sum(name).alias(name) for name in partial_counts.columns[1:])
        )
    )
    _, n_documents, n_tokens = counts.filter(F.col("term").isNull()).first() or (
        None,
        0,
        0,
    )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
                postings = _build_postings(batch["text"][text_slice])
                scaled_lengths = [
                    b_percent * length * n_documents // max(n_tokens, 1)
                    for length in postings.lengths.tolist()
                ]
                norms = 100 - b_percent + np.array(scaled_lengths)
                impacts = (
                    10**9
                    * postings.frequency
                    // (1000 * postings.frequency + k1_tenths * norms[postings.text])
                )
                yield _build_index_batch(
                    batch["doc_id"][text_slice], postings, impacts
                ).filter(postings.lengths > 0)

    weight = F.floor(
        1000 * F.log(F.lit(2.0 * n_documents + 2) / (2 * F.col("n_documents") + 1))
    )
    return SearchIndex(
        stored(
            texts.filter(F.col("doc_id").isNotNull()).mapInArrow(
                index_partition, _INDEX_SCHEMA
            )
        ),
        counts.filter(F.col("term").isNotNull()).select("term", weight.alias("weight")),
    )


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "query_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(query_id, rank, doc_id, score)`` for each query's top ``k`` documents with a positive score.

    The score is the sum of weight times impact over the query's distinct terms; ties go to the smaller
    document id. Rows with the same query id, including null, are merged into one query. Queries with no
    indexed terms, such as null or empty ones, return no rows. The index is scanned once per query block.
    """
    text = F.translate(
        clean_text(text_col), string.ascii_uppercase, string.ascii_lowercase
    )
    terms = F.explode(F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0))
    query_terms = queries.select(
        F.col(id_col).alias("query_id"), terms.alias("term")
    ).distinct()
    terms_by_query = query_terms.join(
        index.weights.filter(F.col("weight") > 0), "term"
    ).groupBy("query_id")
    size = F.sum(F.octet_length("term") + 16).alias("size")
    weighted_queries = stored(
        terms_by_query.agg(
            F.collect_list(F.struct("term", "weight")).alias("entries"), size
        )
    )
    hits_schema = f"query_id {weighted_queries.schema['query_id'].dataType.simpleString()}, doc_id long, score long"

    def search_block(block: pa.Table) -> DataFrame:
        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            accumulators = [
                TopKAccumulator(query_batch, k)
                for query_batch in _split_into_batches(block)
            ]
            for documents in batches:
                for accumulator in accumulators:
                    accumulator.offer(documents)
            yield from (accumulator.hits() for accumulator in accumulators)

        partial_hits = index.documents.mapInArrow(scan_partition, hits_schema)
        return stored(
            top_k_per_group(partial_hits, ["query_id"], [F.desc("score"), "doc_id"], k)
        )

    return reduce(DataFrame.union, map(search_block, _blocks(weighted_queries))).select(
        "query_id", "rank", "doc_id", "score"
    )


class TopKAccumulator:
    """Track the top ``k`` documents for each query in a batch, within one task."""

    def __init__(self, queries: pa.Table, k: int) -> None:
        entries = queries["entries"].combine_chunks()
        terms, weights = entries.flatten().flatten()
        encoded = pc.dictionary_encode(terms)
        self.query_ids = queries["query_id"].combine_chunks()
        self.k = k
        self.n_rescored = 0
        self.vocabulary = encoded.dictionary
        self.hashes = _hashes(encoded.dictionary)
        self.term = encoded.indices.to_numpy()
        self.weight = weights.to_numpy()
        self.offsets = lengths_to_offsets(pc.list_value_length(entries).to_numpy())
        self.scores, self.doc_ids = np.zeros((2, len(queries), k), np.int64)

    def offer(self, documents: pa.RecordBatch) -> None:
        """Update each query's top ``k`` with a batch of index rows."""
        chunk_size = max(
            1, _BATCH_LOOKUPS // max(len(self.vocabulary), 4 * len(self.query_ids))
        )
        for start in range(0, len(documents), chunk_size):
            self._rescore(documents[start : start + chunk_size])

    def hits(self) -> pa.RecordBatch:
        query_idx, rank_idx = np.nonzero(self.scores)
        columns = [
            self.query_ids.take(query_idx),
            self.doc_ids[query_idx, rank_idx],
            self.scores[query_idx, rank_idx],
        ]
        return pa.record_batch(columns, ["query_id", "doc_id", "score"])

    def upper_bounds(self, sketches: pa.Array) -> np.ndarray:
        """Return score upper bounds by query and document, looking up all terms at once for each sketch width."""
        cells, offsets = to_utf8_buffers(sketches)
        widths, levels = np.diff(offsets), []
        for width in np.unique(widths):
            cell_matrix = cells[
                offsets[:-1][widths == width] + np.arange(width)[:, None]
            ]
            levels.append(cell_matrix[self.hashes & (width - 1)].min(axis=0))
        levels, weights = np.hstack(levels), self.weight.astype(np.float64)
        sums = [
            weights[start:end] @ levels[self.term[start:end]]
            for start, end in zip(self.offsets, self.offsets[1:])
        ]
        return (
            _QUANTIZATION_STEP
            * np.array(sums, np.int64)[:, np.argsort(np.argsort(widths, kind="stable"))]
        )

    def _rescore(self, documents: pa.RecordBatch) -> None:
        """Compute exact scores, ``k`` per query at a time by descending bound, until no document can reach the top k."""
        bounds = self.upper_bounds(documents["sketch"])
        doc_ids = documents["doc_id"].to_numpy()
        order = np.argsort(-bounds, axis=1)
        impacts = np.zeros((len(documents), len(self.vocabulary)), np.int32)
        is_loaded = np.zeros(len(documents), bool)
        for start in range(0, len(documents), self.k):
            candidates = order[:, start : start + self.k]
            # A bound equal to the k-th score cannot be pruned, since the smaller id wins a tie.
            query_idx, candidate_idx = np.nonzero(
                np.take_along_axis(bounds, candidates, 1)
                >= np.maximum(self.scores[:, -1:], 1)
            )
            if not len(query_idx):
                return
            doc_idx = candidates[query_idx, candidate_idx]
            unloaded_idx = np.unique(doc_idx[~is_loaded[doc_idx]])
            self._read_impacts(documents, unloaded_idx, impacts)
            is_loaded[unloaded_idx] = True

            n_terms = np.diff(self.offsets)[query_idx]
            entry_idx = concat_ranges(self.offsets[query_idx], n_terms)
            term_scores = (
                self.weight[entry_idx]
                * impacts[np.repeat(doc_idx, n_terms), self.term[entry_idx]]
            )
            exact_scores = np.zeros(candidates.shape, np.int64)
            exact_scores[query_idx, candidate_idx] = np.add.reduceat(
                term_scores, lengths_to_offsets(n_terms)[:-1]
            )
            self._keep_best(
                np.hstack([self.scores, exact_scores]),
                np.hstack([self.doc_ids, doc_ids[candidates]]),
            )
            self.n_rescored += len(query_idx)

    def _read_impacts(
        self, documents: pa.RecordBatch, row_idx: np.ndarray, impacts: np.ndarray
    ) -> None:
        terms = pc.split_pattern(documents["terms"].take(row_idx), " ")
        term_idx = (
            pc.index_in(terms.flatten(), self.vocabulary).fill_null(-1).to_numpy()
        )
        doc_idx = row_idx[pc.list_parent_indices(terms).to_numpy()]
        is_query_term = term_idx >= 0
        impacts[doc_idx[is_query_term], term_idx[is_query_term]] = (
            documents["impacts"].take(row_idx).flatten().to_numpy()[is_query_term]
        )

    def _keep_best(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        top_k_idx = np.lexsort((doc_ids, -scores))[:, : self.k]
        self.scores, self.doc_ids = np.take_along_axis(
            scores, top_k_idx, 1
        ), np.take_along_axis(doc_ids, top_k_idx, 1)


def _is_term_byte(data: np.ndarray) -> np.ndarray:
    return (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )


def _build_postings(texts: pa.Array) -> _Postings:
    words = split_words(texts, lower=True, letters=_is_term_byte)
    encoded = pc.dictionary_encode(words.array())
    pairs, frequency = np.unique(
        offsets_to_parent_indices(words.bounds) << 32 | encoded.indices.to_numpy(),
        return_counts=True,
    )
    return _Postings(
        encoded.dictionary,
        pairs >> 32,
        pairs & 0xFFFFFFFF,
        frequency,
        np.diff(words.bounds),
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document and occurrence counts per term. The null term holds the counts across all terms."""
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
            postings = _build_postings(batch["text"][text_slice])
            occurrences = np.bincount(postings.term, postings.frequency).astype(
                np.int64
            )
            counts = {
                "term": pa.concat_arrays(
                    [postings.vocabulary, pa.nulls(1, pa.string())]
                ),
                "n_documents": np.append(
                    np.bincount(postings.term), np.count_nonzero(postings.lengths)
                ),
                "n_occurrences": np.append(occurrences, occurrences.sum()),
            }
            yield pa.record_batch(counts)


def _hashes(terms: pa.Array) -> np.ndarray:
    """Return two 32-bit hashes per term, with shape ``(2, len(terms))``."""
    digests = np.fromiter(
        map(xxhash.xxh3_64_intdigest, terms.cast(pa.binary()).to_pylist()),
        np.uint64,
        len(terms),
    )
    return np.stack([digests >> 32, digests & 0xFFFFFFFF]).astype(np.int64)


def _build_index_batch(
    doc_ids: pa.Array, found: _Postings, impacts: np.ndarray
) -> pa.RecordBatch:
    n_distinct = np.bincount(found.text, minlength=len(doc_ids))
    widths = 1 << np.ceil(np.log2(np.maximum(CELLS_PER_TERM * n_distinct, 1))).astype(
        np.int64
    )
    sketch_offsets = lengths_to_offsets(widths)
    term_offsets = lengths_to_offsets(n_distinct)
    cells = np.zeros(sketch_offsets[-1], np.uint8)
    levels = (-(-impacts // _QUANTIZATION_STEP)).astype(np.uint8)
    first_cell = np.repeat(sketch_offsets[:-1], n_distinct)
    mask = np.repeat(widths - 1, n_distinct)
    for hashes in _hashes(found.vocabulary):
        np.maximum.at(cells, first_cell + (hashes[found.term] & mask), levels)
    buffers = [None, pa.py_buffer(sketch_offsets.astype(np.int32)), pa.py_buffer(cells)]
    columns = {
        "doc_id": doc_ids,
        "sketch": pa.Array.from_buffers(pa.binary(), len(doc_ids), buffers),
        "terms": pc.binary_join(
            to_list_array(found.vocabulary.take(found.term), term_offsets), " "
        ),
        "impacts": to_list_array(impacts.astype(np.int32), term_offsets),
    }
    return pa.record_batch(columns)


def _blocks(queries: DataFrame, depth: int = 0) -> Iterator[pa.Table]:
    """Hash-partition queries until each block fits ``BLOCK_BYTES`` or has one query, collecting one block at a time."""
    n_queries, total_bytes = queries.agg(F.count("*"), F.sum("size")).first()
    if n_queries > 1 and total_bytes > BLOCK_BYTES:
        n_buckets = min(total_bytes // BLOCK_BYTES * 5 // 4 + 1, n_queries)
        bucket = F.pmod(F.xxhash64("query_id", F.lit(depth)), F.lit(n_buckets))
        for bucket_id in range(n_buckets):
            yield from _blocks(queries.filter(bucket == bucket_id), depth + 1)
    elif n_queries or not depth:
        yield queries.toArrow()


def _split_into_batches(block: pa.Table) -> list[pa.Table]:
    batch_ids = (
        np.cumsum(pc.list_value_length(block["entries"]).to_numpy()) // _BATCH_TERMS
    )
    return [block.filter(batch_ids == batch_id) for batch_id in np.unique(batch_ids)]
