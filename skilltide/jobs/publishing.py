"""Publish layers under stable names in the Spark catalog, for consumers that do not use this library.

Each name is a view over a fully written directory of plain files. Publishing atomically repoints the
view to the latest directory, so readers see either the old rows or the new ones, and nothing is deleted.
Unlike a table, a view is resolved on every query, so other sessions need no ``REFRESH`` and
see added columns immediately.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

from skilltide.jobs.exchange import export_layer
from skilltide.sources.files import escape_glob
from skilltide.sources.lake import Lake


def publish_layers(
    lake: Lake,
    view_names: Mapping[str, str],
    export_root: str | None = None,
    fmt: str = "parquet",
) -> None:
    """Publish each layer's current rows as a view, given ``view_names`` such as ``{"gold": "reports.skill_trends"}``.

    By default nothing is copied: pending changes are compacted and the view points to the layer's own
    directory. Republish before that directory expires. With ``export_root``, the view points to a ``fmt``
    export under that path, independent of the lake. All directories are written before any view is
    updated, so a failed write leaves every view unchanged.
    """
    views = {layer: _quote_identifier(name) for layer, name in view_names.items()}
    if export_root is None and fmt != "parquet":
        raise ValueError(
            f"The layers are stored as Parquet; give an export_root to publish them as {fmt}."
        )
    paths = {
        layer: (
            export_layer(lake, layer, export_root, fmt)
            if export_root
            else _get_layer_folder(lake, layer)
        )
        for layer in views
    }
    for layer, view in views.items():
        _create_or_update_view(lake.spark, view, fmt, paths[layer])


def _get_layer_folder(lake: Lake, layer: str) -> str:
    table = getattr(lake, layer)
    if not table.exists() or table.latest().kind == "changes":
        table.compact()
    return str(table.latest().folder)


def _create_or_update_view(spark: SparkSession, view: str, fmt: str, path: str) -> None:
    escaped_path = escape_glob(path).replace("`", "``")
    # CREATE OR REPLACE drops the view before recreating it, so a concurrent reader could find it missing.
    command = "ALTER" if spark.catalog.tableExists(view) else "CREATE"
    spark.sql(
        f"{command} VIEW {view} AS SELECT * FROM {_quote_identifier(fmt)}.`{escaped_path}`"
    )


def _quote_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+(\.\w+){0,2}", name):
        raise ValueError(
            f"{name!r} is not a name of the form [catalog.][database.]table."
        )
    return ".".join(f"`{part}`" for part in name.split("."))
