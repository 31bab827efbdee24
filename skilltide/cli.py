"""Command-line entry points: ``python -m skilltide <command>``, or the same under ``spark-submit``."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from skilltide import schemas
from skilltide.functions.keys import DEFAULT_PREFIX
from skilltide.jobs import (
    compaction,
    exchange,
    ingest,
    language_model,
    layers,
    recovery,
    report,
    retention,
    weekly,
)
from skilltide.jobs.evolution import add_fields
from skilltide.jobs.publishing import publish_layers
from skilltide.jobs.refresh import refresh_from_raw_zone
from skilltide.plans import discover_queries
from skilltide.session import build_session
from skilltide.sources.lake import Lake
from skilltide.sources.streams import read_parquet_stream
from skilltide.streaming import layers as streaming
from skilltide.vocabulary import (
    DEFAULT_RULES,
    DEFAULT_SKILLS,
    Vocabulary,
    load_rules,
    load_skills,
)

_OPTIONS = {
    "--lake": {"required": True, "help": "folder that holds the stored tables"},
    "--raw": {"help": "folder of the raw zone (default: <lake>/landing)"},
    "--fetches": {"required": True, "help": "Parquet table of feed responses"},
    "--prefix": {
        "default": DEFAULT_PREFIX,
        "help": "start of the snapshots' keys (default: %(default)s)",
    },
    "--landed": {
        "help": "Parquet table of typed copies, to read instead of the raw zone"
    },
    "--late-text": {
        "action": "store_true",
        "help": "read the landed table twice instead of shuffling its text",
    },
    "--multiline": {
        "action": "store_true",
        "help": "also read raw files whose JSON spans lines",
    },
    "--skills": {
        "help": "Parquet table with a term column (default: the built-in skills)"
    },
    "--rules": {"help": "Parquet table of label rules (default: the built-in rules)"},
    "--whole-tokens": {
        "action": "store_true",
        "help": "count a skill only where it stands alone",
    },
    "--start": {
        "choices": layers.STAGES,
        "default": "bronze",
        "help": "first stage to run",
    },
    "--template": {
        "type": lambda path: Path(path).read_text(encoding="utf-8"),
        "help": "file with a prompt template",
    },
    "--as-of": {
        "type": dt.date.fromisoformat,
        "help": "report on the last week that was over on this day",
    },
    "--model": {
        "type": pkgutil.resolve_name,
        "help": "module:function that answers a prompt",
    },
    "--send": {
        "type": pkgutil.resolve_name,
        "help": "module:function that posts a text to the chat",
    },
    "layer": {"choices": layers.STAGES, "help": "the stored layer"},
    "stage": {
        "choices": tuple(exchange.REQUIRED_COLUMNS),
        "help": "first stage to run",
    },
    "path": {
        "help": "folder of the plain table, or for an export the folder to put it in"
    },
    "--format": {
        "default": "parquet",
        "help": "any format that Spark reads and writes (default: %(default)s)",
    },
    "name_start": {
        "help": "what to put before each layer's name in the catalog, as in reports.postings_"
    },
    "--export-to": {
        "help": "folder for copies to publish, instead of the layers' own files"
    },
    "fields": {"help": "names and types, as in 'url string, verified boolean'"},
    "first_day": {"type": dt.date.fromisoformat, "help": "first UTC day of fetches"},
    "last_day": {"type": dt.date.fromisoformat, "help": "last UTC day of fetches"},
    "company": {"help": "name of the company, in any case"},
    "day": {
        "type": dt.date.fromisoformat,
        "help": "UTC day from whose start the age of postings is counted",
    },
    "--keep-days": {
        "type": int,
        "default": retention.RETENTION_DAYS,
        "help": "greatest age to keep (default: %(default)s)",
    },
    "file": {"help": "JSON file of trend rows"},
    "week": {"nargs": "?", "help": "label of the week (default: current)"},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--data": {"required": True, "help": "folder of input tables"},
    "--out": {"help": "new folder to write the result to, instead of showing it"},
}
_LAKE_OPTIONS = ("--lake", "--raw")
_VOCABULARY_OPTIONS = ("--skills", "--rules", "--whole-tokens")
_PROMPT_OPTIONS = ("--template", "--as-of")


class Commands:
    """CLI handlers, one method per subcommand. Each prints its own user-facing output, if any."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace) -> None:
        self.spark = spark
        self.args = args

    def ingest(self) -> None:
        """Land feed responses in the raw zone."""
        _show(
            ingest.land_fetches(self._lake(), self._fetches(), self.args.prefix)
            .groupBy("outcome")
            .count()
        )

    def bronze(self) -> None:
        """Rebuild bronze from the raw zone."""
        layers.build_bronze(self._lake(), self._copies(), self.args.late_text)

    def silver(self) -> None:
        """Rebuild silver from stored bronze."""
        layers.build_silver(self._lake(), self._vocabulary())

    def gold(self) -> None:
        """Rebuild gold from stored silver."""
        layers.build_gold(self._lake())

    def rebuild(self) -> None:
        """Rebuild bronze, silver and gold in order."""
        layers.rebuild(
            self._lake(), self._vocabulary(), self.args.start, self._copies()
        )

    def refresh(self) -> None:
        """Incrementally update bronze, silver and gold with data landed or replaced since the last refresh."""
        if self.args.landed:
            landed_stream = read_parquet_stream(
                self.spark, self.args.landed, schemas.LANDED_POSTING
            )
            streaming.refresh(self._lake(), landed_stream, self._vocabulary())
        else:
            refresh_from_raw_zone(self._lake(), self._vocabulary())

    def report(self) -> None:
        """Store the report prompt for gold's latest week."""
        _print_texts(
            report.prepare_report(self._lake(), self.args.template, self.args.as_of),
            "prompt",
        )

    def narrate(self) -> None:
        """Write the latest week's report, and deliver it if a sender is given."""
        lake = self._lake()
        narrative = language_model.write_narrative(
            lake, self.args.model, self.args.template, self.args.as_of
        )
        if self.args.send:
            language_model.deliver_pending_reports(lake, self.args.send)
        _print_texts(narrative, "text")

    def weekly(self) -> None:
        """Ingest, rebuild and store the report prompt in one run."""
        args = self.args
        result = weekly.run_weekly_pipeline(
            self._lake(),
            self._fetches(),
            self._vocabulary(),
            args.template,
            args.as_of,
            args.prefix,
        )
        _show(result.orderBy("skill"))

    def compact(self) -> None:
        """Compact the raw zone's small files into weekly directories."""
        _show(compaction.compact_raw_zone(self._lake()).orderBy("fetch_week"))

    def salvage(self) -> None:
        """Recover records from truncated or pretty-printed raw files and land them in a readable format."""
        _show(
            recovery.salvage_files(self._lake()).groupBy("path").count().orderBy("path")
        )

    def export(self) -> None:
        """Write a stored layer as a plain table for other tools, and print its path."""
        print(
            exchange.export_layer(
                self._lake(), self.args.layer, self.args.path, self.args.format
            )
        )

    def publish(self) -> None:
        """Register the current bronze, silver and gold tables in the catalog under stable names."""
        table_names = {layer: self.args.name_start + layer for layer in layers.STAGES}
        publish_layers(self._lake(), table_names, self.args.export_to, self.args.format)

    def widen(self) -> None:
        """Add feed fields to the stored bronze and silver, backfilled from the raw zone."""
        add_fields(self._lake(), self.args.fields)

    def expire(self) -> None:
        """Delete expired postings from bronze and silver but not gold, and print the directories pending deletion."""
        as_of = dt.datetime.combine(self.args.day, dt.time(), dt.timezone.utc)
        for directory in retention.expire_postings(
            self._lake(), as_of, self.args.keep_days, self._vocabulary()
        ):
            print(directory)

    def erase(self) -> None:
        """Delete a company's postings from all layers, and print the directories pending deletion."""
        for directory in retention.erase_company(
            self._lake(), self.args.company, self._vocabulary()
        ):
            print(directory)

    def scan(self) -> None:
        """Read the raw records fetched in a date range, plus those without a fetch timestamp."""
        args = self.args
        self._put_out(
            layers.read_records_fetched_between(
                self._lake(), args.first_day, args.last_day, args.prefix
            )
        )

    def start(self) -> None:
        """Run a stage and all downstream stages from a plain table."""
        exchange.run_from_table(
            self._lake(),
            self.args.stage,
            self.args.path,
            self.args.format,
            self._vocabulary(),
        )

    def prompt(self) -> None:
        """Render a report prompt from a precomputed trend file."""
        _print_texts(
            report.build_prompt_from_file(
                self.spark, self.args.file, self.args.week, self.args.template
            ),
            "prompt",
        )

    def query(self) -> None:
        """Run a named query over a folder of input tables."""
        self._put_out(discover_queries()[self.args.name](self.spark, self.args.data))

    def _put_out(self, df: DataFrame) -> None:
        if self.args.out:
            df.write.parquet(self.args.out)
        else:
            _show(df)

    def _lake(self) -> Lake:
        return Lake(self.spark, self.args.lake, self.args.raw)

    def _fetches(self) -> DataFrame:
        return self.spark.read.schema(schemas.FETCH).parquet(self.args.fetches)

    def _copies(self) -> DataFrame | None:
        if self.args.landed:
            return self.spark.read.schema(schemas.LANDED_POSTING).parquet(
                self.args.landed
            )
        return (
            layers.read_raw_records(self._lake(), multiline=True)
            if self.args.multiline
            else None
        )

    def _vocabulary(self) -> Vocabulary:
        skills = (
            load_skills(self.spark.read.parquet(self.args.skills))
            if self.args.skills
            else DEFAULT_SKILLS
        )
        rules = (
            load_rules(self.spark.read.parquet(self.args.rules))
            if self.args.rules
            else DEFAULT_RULES
        )
        return Vocabulary(skills, rules, self.args.whole_tokens)


_COMMANDS: dict[Callable[[Commands], None], Sequence[str]] = {
    Commands.weekly: (
        *_LAKE_OPTIONS,
        "--fetches",
        "--prefix",
        *_VOCABULARY_OPTIONS,
        *_PROMPT_OPTIONS,
    ),
    Commands.ingest: (*_LAKE_OPTIONS, "--fetches", "--prefix"),
    Commands.bronze: (*_LAKE_OPTIONS, "--landed", "--late-text", "--multiline"),
    Commands.silver: (*_LAKE_OPTIONS, *_VOCABULARY_OPTIONS),
    Commands.gold: _LAKE_OPTIONS,
    Commands.rebuild: (
        *_LAKE_OPTIONS,
        "--start",
        "--landed",
        "--multiline",
        *_VOCABULARY_OPTIONS,
    ),
    Commands.refresh: (*_LAKE_OPTIONS, "--landed", *_VOCABULARY_OPTIONS),
    Commands.report: (*_LAKE_OPTIONS, *_PROMPT_OPTIONS),
    Commands.narrate: (*_LAKE_OPTIONS, *_PROMPT_OPTIONS, "--model", "--send"),
    Commands.compact: _LAKE_OPTIONS,
    Commands.salvage: _LAKE_OPTIONS,
    Commands.export: ("layer", "path", "--format", *_LAKE_OPTIONS),
    Commands.publish: ("name_start", "--export-to", "--format", *_LAKE_OPTIONS),
    Commands.widen: ("fields", *_LAKE_OPTIONS),
    Commands.expire: ("day", "--keep-days", *_LAKE_OPTIONS, *_VOCABULARY_OPTIONS),
    Commands.erase: ("company", *_LAKE_OPTIONS, *_VOCABULARY_OPTIONS),
    Commands.scan: ("first_day", "last_day", "--prefix", "--out", *_LAKE_OPTIONS),
    Commands.start: ("stage", "path", "--format", *_LAKE_OPTIONS, *_VOCABULARY_OPTIONS),
    Commands.prompt: ("file", "week", "--template"),
    Commands.query: ("name", "--data", "--out"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected command, reusing ``spark`` if provided."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("skilltide").setLevel(logging.INFO)
    args.command(Commands(spark or build_session(local_cores=args.local), args))


def _show(df: DataFrame) -> None:
    df.show(100, truncate=100)


def _print_texts(df: DataFrame, column: str) -> None:
    for row in df.select(column).toLocalIterator():
        if row[column] is None:
            raise SystemExit("The input is not one JSON array of trend rows.")
        print(row[column])


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skilltide", description="Weekly skill-demand trends from job postings."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine with so many cores",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser
