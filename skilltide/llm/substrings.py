"""Exact substring deduplication: remove passages seen earlier in the corpus, using one FM-index per shard.

Matching every document against every shard would be quadratic, so shards are partitioned by content.
Each window of words has an anchor (its minimizer, the shorter n-gram with the lowest hash), and
identical windows have identical anchors. Consecutive windows with the same anchor form a segment.
Segments with a repeated anchor are sent to that anchor's shard, where earlier segments are indexed
and later ones are matched against the index. Hashes only partition the data; the index decides matches.

Skewed anchors are salted across shards, and each shard also receives the earliest occurrence of its segments.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skilltide.llm.fm_index import FMIndex
from skilltide.llm.steps import stored
from skilltide.llm.texts import (
    clean_text,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    iter_text_slices,
    split_words,
    from_utf8_buffers,
    text_udf,
)

# Approximate limits on segments per anchor in one shard, and on shard size in bytes.
MAX_SEGMENTS = 2_000
SHARD_BYTES = 6 << 20

_ORIGIN_COLUMNS = ("doc", "variant", "start")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 20,
    max_segments: int = MAX_SEGMENTS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate passages and return ``(doc_id, n_words, n_removed, removed, text)`` for each row.

    A word is removed if it belongs to a run of ``window`` words that also starts earlier, either in a
    document with a smaller id or in the same document. Windows are matched against the original input.
    ``removed`` lists the removed ``(start, end)`` word index ranges, and ``text`` holds the remaining
    words joined by single spaces.

    Null texts have no words. Null ids sort last, and different texts with the same id are ordered by
    hash. Duplicate rows are treated as one document and get the same result. Other columns are ignored,
    and empty input produces an empty result.
    """
    if window < 2:
        raise ValueError("window must be 2 words or more.")
    doc_key = F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1))
    texts = docs.select(
        F.col(id_col).alias("doc_id"),
        doc_key.alias("doc"),
        F.hash(text_col).alias("variant"),
        F.col(text_col).alias("text"),
    )
    segments = stored(_find_candidate_segments(texts, window, max_segments))
    unsalted = segments.filter(F.col("n_salts") == 1).select(
        *_ORIGIN_COLUMNS, "text", F.col("anchor").alias("route")
    )
    routed = unsalted.unionByName(
        _partition_segments(segments.filter(F.col("n_salts") > 1), window)
    )
    shards = routed.repartition("route").sortWithinPartitions("route", *_ORIGIN_COLUMNS)
    duplicate_ranges = shards.mapInArrow(
        lambda batches: _find_duplicate_ranges(batches, window),
        "doc long, variant int, start int, end int",
    )
    ranges_by_doc = stored(
        duplicate_ranges.groupBy("doc", "variant").agg(
            F.collect_set(F.struct("start", "end")).alias("repeats")
        )
    )

    return_type = "struct<n_words: long, n_removed: long, removed: array<struct<start: int, end: int>>, text: string>"
    deduplicated = F.arrow_udf(_remove_ranges_from_batches, return_type)(
        clean_text("text"), F.coalesce("repeats", F.array())
    )
    texts_with_ranges = texts.join(ranges_by_doc, ["doc", "variant"], "left")
    return texts_with_ranges.select("doc_id", deduplicated.alias("kept")).select(
        "doc_id", "kept.*"
    )


def _find_candidate_segments(
    texts: DataFrame, window: int, max_segments: int
) -> DataFrame:
    """Return the segments with a repeated anchor, including their text and the anchor's number of salt buckets."""
    segment_udf = text_udf(
        lambda chunk: _pieces(chunk, window),
        "array<struct<anchor: long, start: int, end: int>>",
    )
    segments = stored(texts.select("doc", "variant", F.inline(segment_udf("text"))))
    repeated_anchors = segments.groupBy("anchor").count().filter(F.col("count") > 1)
    repeated_anchors = stored(
        repeated_anchors.select(
            "anchor", F.ceil(F.col("count") / max_segments).cast("int").alias("n_salts")
        )
    )
    candidates = segments.join(repeated_anchors, "anchor").groupBy("doc", "variant")
    candidates = stored(
        candidates.agg(
            F.collect_set(F.struct("anchor", "n_salts", "start", "end")).alias("pieces")
        )
    )
    candidate_texts = texts.join(candidates, ["doc", "variant"]).select(
        "doc", "variant", clean_text("text").alias("text"), "pieces"
    )
    return candidate_texts.mapInArrow(
        _extract_segments,
        "doc long, variant int, start int, text string, anchor long, n_salts int",
    )


def _pieces(texts: pa.Array, window: int) -> pa.Array:
    words = split_words(texts)
    encoded = pc.dictionary_encode(words.array())
    vocabulary = encoded.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    hashes = np.append(hashes[encoded.indices.to_numpy()], np.zeros(window, np.uint64))

    # Shorter anchors would produce fewer segments but more false-positive candidates.
    anchor_words = max(1, window * 2 // 5)
    anchors = np.zeros(len(hashes) - anchor_words + 1, np.uint64)
    for shift in range(anchor_words):
        anchors = (anchors + hashes[shift : shift + len(anchors)]) * _HASH_MULTIPLIER
    # Pack the position into the low bits so each window's minimum identifies its leftmost lowest hash.
    rolling_min = anchors & ~_POSITION_MASK | np.arange(len(anchors), dtype=np.uint64)
    span = 1
    while (shift := min(span, window - anchor_words + 1 - span)) > 0:
        rolling_min = np.minimum(rolling_min[:-shift], rolling_min[shift:])
        span = span + shift

    n_windows = np.maximum(np.diff(words.bounds) - window + 1, 0)
    window_starts = concat_ranges(words.bounds[:-1], n_windows)
    anchor_idx = (rolling_min[window_starts] & _POSITION_MASK).view(np.int64)
    first_window = np.flatnonzero(np.diff(anchor_idx, prepend=-1))
    bounds = np.searchsorted(first_window, lengths_to_offsets(n_windows))
    start = (
        window_starts[first_window] - words.bounds[offsets_to_parent_indices(bounds)]
    )
    end = start + np.diff(first_window, append=len(window_starts)) + window - 1
    fields = [
        anchors[anchor_idx[first_window]].view(np.int64),
        start.astype(np.int32),
        end.astype(np.int32),
    ]
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["anchor", "start", "end"]), bounds
    )


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"]):
            rows = batch[text_slice]
            words, segments = split_words(rows["text"]), rows["pieces"].flatten()
            joined, offsets = words.spaced()
            text_idx = np.repeat(
                np.arange(len(rows)), rows["pieces"].value_lengths().to_numpy()
            )
            starts, ends = (
                offsets[words.bounds[text_idx] + segments.field(name).to_numpy()]
                for name in ("start", "end")
            )
            text = from_utf8_buffers(
                joined[concat_ranges(starts, ends - 1 - starts)],
                lengths_to_offsets(ends - 1 - starts),
            )
            origin = {
                name: rows[name].take(text_idx) for name in ("doc", "variant")
            } | {"start": segments.field("start")}
            yield pa.record_batch(
                origin
                | {"text": text}
                | {name: segments.field(name) for name in ("anchor", "n_salts")}
            )


def _partition_segments(segments: DataFrame, window: int) -> DataFrame:
    """Key segments with skewed anchors by their text, co-locating each duplicate with its earliest occurrence.

    Different segments can still share a window, so each earliest occurrence is also split into individually keyed windows.
    """
    earliest = segments.groupBy("text").agg(
        F.min(F.struct(*_ORIGIN_COLUMNS)).alias("origin"),
        F.max("n_salts").alias("n_salts"),
    )
    earliest = earliest.select(
        "origin.*", "n_salts", F.split("text", " ").alias("words")
    )
    exploded = earliest.select(
        "*", F.explode(F.sequence(F.lit(0), F.size("words") - window)).alias("shift")
    )
    text = F.array_join(F.slice("words", F.col("shift") + 1, window), " ").alias("text")
    windows = exploded.select(
        "doc",
        "variant",
        (F.col("start") + F.col("shift")).alias("start"),
        text,
        "n_salts",
    )
    return _salt_skewed_anchors(segments).unionByName(
        _salt_skewed_anchors(stored(windows))
    )


def _salt_skewed_anchors(segments: DataFrame) -> DataFrame:
    salted_key = F.xxhash64(
        "text", F.pmod(F.xxhash64(*_ORIGIN_COLUMNS), F.col("n_salts"))
    )
    salted = segments.select(*_ORIGIN_COLUMNS, "text", salted_key.alias("route"))
    earliest_per_key = salted.groupBy("text", "route").agg(
        F.min(F.struct(*_ORIGIN_COLUMNS)).alias("origin")
    )
    replicas = earliest_per_key.withColumn(
        "earliest", F.min("origin").over(Window.partitionBy("text"))
    )
    return salted.unionByName(
        replicas.filter(F.col("earliest") != F.col("origin")).select(
            "earliest.*", "text", "route"
        )
    )


def _find_duplicate_ranges(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Split rows sorted by ``route`` into shards at key boundaries, and search each shard for duplicates."""
    buffer = None
    for batch in batches:
        buffer = pa.concat_batches([buffer, batch]) if buffer else batch
        if buffer.nbytes >= SHARD_BYTES:
            routes = buffer["route"].to_numpy()
            n_complete = np.searchsorted(routes, routes[-1])
            yield from _search_shard(buffer[:n_complete], window)
            buffer = buffer[n_complete:]
    if buffer:
        yield from _search_shard(buffer, window)


def _search_shard(segments: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    """Yield the word ranges covered by windows that have an earlier occurrence."""
    same_route = np.diff(segments["route"].to_numpy()) == 0
    if not same_route.any():
        return
    origins = np.stack([segments[name].to_numpy() for name in _ORIGIN_COLUMNS])
    order = np.lexsort(origins[::-1])
    segments, origins = segments.take(order), origins[:, order]
    has_later = np.append(same_route, False)[order]
    has_earlier = np.append(False, same_route)[order]
    origin_rank = np.append(
        0, np.cumsum((origins[:, 1:] != origins[:, :-1]).any(axis=0))
    )

    # Identical segments are indexed once and queried once. Their ids are assigned in order of first occurrence.
    encoded = pc.dictionary_encode(segments["text"])
    segment_ids = encoded.indices.to_numpy()
    words = split_words(encoded.dictionary)
    symbols = pc.dictionary_encode(words.array()).indices.to_numpy() + 1
    sizes = np.diff(words.bounds)
    indexed_ids = np.unique(segment_ids[has_later])
    query_ids = np.unique(segment_ids[has_earlier])
    index = FMIndex(
        symbols[concat_ranges(words.bounds[indexed_ids], sizes[indexed_ids])],
        lengths_to_offsets(sizes[indexed_ids]),
        window,
    )
    offsets = lengths_to_offsets(sizes[query_ids])
    match_lengths, first_texts = index.matching_statistics(
        symbols[concat_ranges(words.bounds[query_ids], sizes[query_ids])], offsets
    )
    first_rank = origin_rank[np.unique(segment_ids, return_index=True)[1]][indexed_ids]

    query_rows = np.flatnonzero(has_earlier)
    n_windows = sizes[segment_ids[query_rows]] - window + 1
    row_idx, shift = np.repeat(query_rows, n_windows), concat_ranges(
        np.zeros_like(query_rows), n_windows
    )
    positions = concat_ranges(
        offsets[np.searchsorted(query_ids, segment_ids[query_rows])], n_windows
    )
    is_duplicate = (match_lengths[positions] >= window) & (
        first_rank[first_texts[positions]] < origin_rank[row_idx]
    )
    row_idx, start = (
        row_idx[is_duplicate],
        origins[2, row_idx[is_duplicate]] + shift[is_duplicate],
    )
    if len(row_idx):
        run_starts = np.flatnonzero(
            (np.diff(row_idx, prepend=-1) != 0) | (np.diff(start, prepend=-1) != 1)
        )
        ranges = {
            "start": start[run_starts],
            "end": np.maximum.reduceat(start, run_starts) + window,
        }
        doc_keys = {
            name: segments[name].take(row_idx[run_starts])
            for name in ("doc", "variant")
        }
        yield pa.record_batch(
            doc_keys
            | {name: values.astype(np.int32) for name, values in ranges.items()}
        )


def _remove_ranges_from_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, repeats in batches:
        for text_slice in iter_text_slices(texts):
            yield _remove_word_ranges(texts[text_slice], repeats[text_slice])


def _remove_word_ranges(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    words = split_words(texts)
    spans = repeats.flatten()
    first_word = np.repeat(words.bounds[:-1], repeats.value_lengths().to_numpy())
    start_counts, end_counts = (
        np.bincount(
            first_word + spans.field(name).to_numpy(), minlength=len(words.starts) + 1
        )
        for name in ("start", "end")
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    retained_bounds = lengths_to_offsets(~is_removed)[words.bounds]
    text = pc.binary_join(
        to_list_array(words.array().filter(~is_removed), retained_bounds), " "
    )

    removed_idx = np.flatnonzero(is_removed)
    text_idx = offsets_to_parent_indices(words.bounds)[removed_idx]
    run_starts = np.flatnonzero(np.diff(removed_idx + text_idx, prepend=-2) != 1)
    start = (removed_idx[run_starts] - words.bounds[text_idx[run_starts]]).astype(
        np.int32
    )
    end = start + np.diff(run_starts, append=len(removed_idx)).astype(np.int32)
    merged_ranges = pa.StructArray.from_arrays([start, end], ["start", "end"])
    removed_ranges = to_list_array(
        merged_ranges, np.searchsorted(text_idx[run_starts], np.arange(len(texts) + 1))
    )
    n_words = np.diff(words.bounds)
    fields = [
        pa.array(n_words),
        pa.array(n_words - np.diff(retained_bounds)),
        removed_ranges,
        text,
    ]
    return pa.StructArray.from_arrays(
        fields, ["n_words", "n_removed", "removed", "text"]
    )
