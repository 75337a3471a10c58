"""Helpers for registering ``(spark, args)`` job functions as CLI subcommands."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from rackpulse.session import get_or_create_session

log = logging.getLogger("rackpulse")

Job = Callable[[SparkSession, Namespace], None]
Options = Callable[[ArgumentParser], object]


class Program:
    """A CLI application whose subcommands are Spark jobs."""

    def __init__(self, name: str, description: str):
        self.parser = ArgumentParser(name, description=description)
        self.subcommands = self.parser.add_subparsers(
            dest="command", required=True, metavar="COMMAND"
        )
        self.jobs: dict[str, Job] = {}

    def command(self, *options: Options) -> Callable[[Job], Job]:
        """Register a function as a subcommand under its name, with its docstring as help text."""

        def register(job: Job) -> Job:
            name = job.__name__.replace("_", "-")
            self.jobs[name] = job
            parser = self.subcommands.add_parser(
                name, help=job.__doc__, description=job.__doc__
            )
            for add_option in options:
                add_option(parser)
            return job

        return register

    def run(self, args: Namespace) -> int:
        """Run the selected job; return 0 on success or 1 if a path or setting is invalid."""
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        log.setLevel(logging.INFO)
        try:
            self.jobs[args.command](get_or_create_session(args.command), args)
        except (AnalysisException, OSError, ValueError) as error:
            log.error("%s", error)
            return 1
        return 0


def option(name: str, description: str, **kwargs: object) -> Options:
    return lambda parser: parser.add_argument(name, help=description, **kwargs)


def path(name: str, description: str) -> Options:
    return option(name, description, required=True, metavar="PATH")
