"""Document fingerprints as invertible Bloom lookup tables (IBLTs), built with DataFrame functions only.

Each distinct paragraph's digest is added to one cell in each of three tables. A cell holds a count,
the XOR of its digests and the XOR of their checksums. Subtracting two sketches cancels their common
digests. The difference is decoded by peeling: a pure cell holds a single digest, and removing that digest
from its other cells exposes more pure cells. If the difference is too large, it is retried with larger tables.

All functions are row-level expressions, so there is no shuffle, duplicate rows get identical results,
other columns are ignored and an empty table stays empty. Only non-empty cells are stored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skilltide.functions.binding import let

N_TABLES = 3
# Cells per table in a fingerprint. A sketch of this size can decode a difference of up to about 60 paragraphs.
TABLE_CELLS = 32
GROWTH, MAX_RETRIES = 8, 7
# Peeling counts as failed if it needs more rounds than this; larger tables need fewer rounds.
_MAX_PEEL_ROUNDS = 24
_CELLS_SCHEMA = "array<struct<cell: int, count: int, digest: long, checksum: int>>"


def split_paragraphs(text: Column | str) -> Column:
    """Split ``text`` into trimmed, non-blank lines. A null text gives an empty array."""
    lines = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"),
        lambda line: F.btrim(line, F.lit(" \t\r\x0b\x0c")),
    )
    return F.filter(lines, lambda line: line != "")


def fingerprint(text: Column | str) -> Column:
    """Return a struct of the full text's ``sketch`` and the ``digests`` needed to build larger sketches.

    A digest is a paragraph's ``xxhash64``. Paragraph order and duplicates are ignored, and null,
    empty and blank texts all produce an empty sketch.
    """
    digests = F.array_distinct(
        F.transform(split_paragraphs(text), lambda paragraph: F.xxhash64(paragraph))
    )
    return let(
        digests,
        lambda hashes: _named_struct(
            (_sum_by_cell(_build_cell_entries(hashes, 1, F.lit(TABLE_CELLS))), hashes),
            "sketch digests",
        ),
    )


def serialize_sketch(fingerprint_col: Column) -> Column:
    """Serialize a fingerprint's sketch to a string whose length is bounded regardless of document size."""
    cells = F.transform(
        fingerprint_col.sketch,
        lambda cell: F.concat_ws(
            ":", cell.cell, cell["count"], F.hex(cell.digest), cell.checksum
        ),
    )
    return F.concat(F.lit(f"{N_TABLES}x{TABLE_CELLS}/"), F.array_join(cells, ","))


def diff_fingerprints(old: Column, new: Column) -> Column:
    """Diff two fingerprints into a struct of ``removed`` and ``added`` digests and the ``table_cells`` needed."""
    return let(
        F.struct(old.alias("old"), new.alias("new")),
        lambda pair: _reconcile_sketches(pair.old, pair.new),
    )


def jaccard_similarity(old: Column, new: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' paragraph sets, or 1 if both are empty."""

    def jaccard(n_old: Column, diff: Column) -> Column:
        return F.coalesce(
            F.try_divide(n_old - F.size(diff.removed), n_old + F.size(diff.added)),
            F.lit(1.0),
        )

    return let(
        old,
        lambda base: let(
            diff_fingerprints(base, new),
            lambda diff: jaccard(F.size(base.digests), diff),
        ),
    )


def _reconcile_sketches(old: Column, new: Column) -> Column:
    """Decode the difference of the stored sketches, retrying with larger sketches until no cells remain."""

    def try_decode(state: Column, table_cells: Column) -> Column:
        negated = F.transform(
            new.sketch,
            lambda cell: _cell_struct(
                cell.cell, -cell["count"], cell.digest, cell.checksum
            ),
        )
        resized = F.concat(
            _build_cell_entries(old.digests, 1, table_cells),
            _build_cell_entries(new.digests, -1, table_cells),
        )
        entries = F.when(
            table_cells == TABLE_CELLS, F.concat(old.sketch, negated)
        ).otherwise(resized)
        is_decoded = (state.table_cells > 0) & (F.size(state.cells) == 0)
        return F.when(is_decoded, state).otherwise(
            _peel_cells(_sum_by_cell(entries), table_cells)
        )

    def finalize(state: Column) -> Column:
        diff = F.struct(
            *(state[name].alias(name) for name in ("removed", "added", "table_cells"))
        )
        return F.when(F.size(state.cells) == 0, diff).otherwise(
            F.raise_error("A paragraph sketch could not be peeled.")
        )

    sizes = F.lit([TABLE_CELLS * GROWTH**retry for retry in range(MAX_RETRIES + 1)])
    return F.aggregate(
        sizes,
        _initial_peel_state(F.array().cast(_CELLS_SCHEMA), F.lit(0)),
        try_decode,
        finalize,
    )


def _peel_cells(cells: Column, table_cells: Column) -> Column:
    """Iteratively extract the digests of all pure cells until none remain or the round limit is reached."""

    def get_pure_digests(state: Column, sign: int) -> Column:
        pure_cells = F.filter(
            state.cells,
            lambda cell: (cell["count"] == sign)
            & (cell.checksum == F.hash(cell.digest)),
        )
        return F.array_distinct(pure_cells.digest)

    def remove_digests(state: Column, diff: Column) -> Column:
        entries = F.concat(
            state.cells,
            _build_cell_entries(diff.removed, -1, table_cells),
            _build_cell_entries(diff.added, 1, table_cells),
        )
        removed = F.concat(state.removed, diff.removed)
        added = F.concat(state.added, diff.added)
        is_stalled = F.size(diff.removed) + F.size(diff.added) == 0
        return _peel_state(
            F.when(is_stalled, state.cells).otherwise(_sum_by_cell(entries)),
            removed,
            added,
            table_cells,
            is_stalled,
        )

    def peel_round(state: Column, _: Column) -> Column:
        digests = F.struct(
            get_pure_digests(state, 1).alias("removed"),
            get_pure_digests(state, -1).alias("added"),
        )
        return F.when(state.stopped, state).otherwise(
            let(digests, lambda diff: remove_digests(state, diff))
        )

    return F.aggregate(
        F.array_repeat(F.lit(0), _MAX_PEEL_ROUNDS),
        _initial_peel_state(cells, table_cells),
        peel_round,
    )


def _initial_peel_state(cells: Column, table_cells: Column) -> Column:
    empty_digests = F.array().cast("array<long>")
    return _peel_state(cells, empty_digests, empty_digests, table_cells, F.lit(False))


def _peel_state(*values: Column) -> Column:
    return _named_struct(values, "cells removed added table_cells stopped")


def _cell_struct(*values: Column) -> Column:
    return _named_struct(values, "cell count digest checksum")


def _named_struct(values: tuple[Column, ...], names: str) -> Column:
    return F.struct(
        *(value.alias(name) for value, name in zip(values, names.split(), strict=True))
    )


def _build_cell_entries(digests: Column, sign: int, table_cells: Column) -> Column:
    """Build one entry per digest and table. The table size seeds the hash, so each retry rehashes the digests."""

    def build_table_entries(table: int) -> Column:
        def build_entry(digest: Column) -> Column:
            cell = (
                F.pmod(F.hash(digest, table_cells + table), table_cells) * N_TABLES
                + table
            )
            return _cell_struct(cell, F.lit(sign), digest, F.hash(digest))

        return F.transform(digests, build_entry)

    return F.concat(*map(build_table_entries, range(N_TABLES)))


def _sum_by_cell(entries: Column) -> Column:
    """Aggregate entries by cell and drop the cells that cancel out, in O(n log n)."""

    def merge(acc: Column, x: Column) -> Column:
        return _cell_struct(
            acc.cell,
            acc["count"] + x["count"],
            acc.digest.bitwiseXOR(x.digest),
            acc.checksum.bitwiseXOR(x.checksum),
        )

    def sum_sorted(sorted_entries: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            return ~F.get(sorted_entries, index).cell.eqNullSafe(
                F.get(sorted_entries, index - 1).cell
            )

        def sum_group(start: Column, end: Column) -> Column:
            return F.aggregate(
                F.slice(sorted_entries, start + 2, end - start - 1),
                sorted_entries[start],
                merge,
            )

        def sum_groups(bounds: Column) -> Column:
            return F.transform(
                F.slice(bounds, 2, F.size(bounds)),
                lambda end, index: sum_group(bounds[index], end),
            )

        return let(
            F.filter(F.sequence(F.lit(0), F.size(sorted_entries)), is_boundary),
            sum_groups,
        )

    return F.filter(
        let(F.sort_array(entries), sum_sorted),
        lambda cell: (cell["count"] != 0) | (cell.digest != 0),
    )
