"""Command-line interface for running a job and publishing its result."""

import argparse
import inspect
import pkgutil
import tomllib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from importlib import import_module
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from bookwright import jobs
from bookwright.session import start_session
from bookwright.settings import Settings
from bookwright.sources.entity_tables import EntityTables
from bookwright.sources.source import Source
from bookwright.sources.warehouse import Warehouse

Job = Callable[..., DataFrame]


def get_all_jobs() -> dict[str, Job]:
    """Return all public job functions that take a ``source`` parameter, keyed by name."""
    modules = [
        import_module(module_info.name)
        for module_info in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}.")
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and name[0] != "_"
        and "source" in inspect.signature(job).parameters
    }


def open_source(spark: SparkSession, layout: str = "folder", **options: Any) -> Source:
    """Create a ``Source`` from the ``[source]`` table of a configuration file."""
    factories_by_layout = {
        "folder": Source.folder,
        "catalog": Source.catalog,
        "entity_folders": EntityTables.folders,
        "entity_catalog": EntityTables.catalog,
    }
    if layout not in factories_by_layout:
        raise ValueError(
            f"Unknown source layout {layout!r}; choose from {sorted(factories_by_layout)}"
        )
    reader = factories_by_layout[layout](spark, **options)
    return reader.source() if isinstance(reader, EntityTables) else reader


def build_job_arguments(job: Job, config: Mapping[str, Any]) -> dict[str, Any]:
    """Convert a configuration to job keyword arguments. A TOML table for ``Settings`` is merged into its default."""
    parameters = inspect.signature(job).parameters
    if unknown_keys := sorted(config.keys() - parameters.keys()):
        raise ValueError(f"{job.__name__} does not take {', '.join(unknown_keys)}")
    return {
        name: (
            _override_settings(parameters[name].default, value)
            if isinstance(parameters[name].default, Settings)
            else value
        )
        for name, value in config.items()
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested command."""
    available_jobs = get_all_jobs()
    parser = argparse.ArgumentParser(prog="bookwright", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show the jobs")
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=available_jobs, metavar="JOB")
    run_parser.add_argument(
        "--source",
        help="folder of the raw tables, unless the configuration has a [source]",
    )
    run_parser.add_argument("--output", required=True, help="folder of the warehouse")
    run_parser.add_argument(
        "--config", type=Path, help="TOML file with the job's arguments"
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        print(
            "\n".join(
                f"{name:33}{inspect.getdoc(job).splitlines()[0]}"
                for name, job in available_jobs.items()
            )
        )
        return

    job = available_jobs[args.job]
    config = (
        tomllib.loads(args.config.read_text(encoding="utf-8")) if args.config else {}
    )
    source_config = config.pop("source", {}) | (
        {"location": args.source} if args.source else {}
    )
    spark_config = config.pop("spark", {})
    if not source_config:
        parser.error("give --source, or a configuration with a [source]")
    try:
        job_kwargs = build_job_arguments(job, config)
    except (TypeError, ValueError) as exc:
        parser.error(str(exc))

    spark = start_session(f"bookwright {args.job}", spark_config)
    source = open_source(spark, **source_config)
    if "output" in inspect.signature(job).parameters:
        result = job(spark, source, output=args.output, **job_kwargs)
    else:
        result = Warehouse(spark, args.output).replace(
            args.job, job(spark, source, **job_kwargs)
        )
    result.show()


def _override_settings(settings: Settings, overrides: Mapping[str, Any]) -> Settings:
    return settings.but(
        **{**overrides, "names": replace(settings.names, **overrides.get("names", {}))}
    )
