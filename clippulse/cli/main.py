"""Argument parsing, config file loading and command dispatch."""

from __future__ import annotations

import logging
import sys
import tomllib
from argparse import ArgumentParser, BooleanOptionalAction
from collections.abc import Mapping, Sequence
from dataclasses import fields
from datetime import timedelta
from pathlib import Path
from typing import Any

import clippulse
from clippulse.cli import batch, reports, streams
from clippulse.cli.command import Command, Run, duration, moment
from clippulse.functions.clock import utc_now
from clippulse.models.examples import SingleClassError
from clippulse.session import get_session
from clippulse.settings import Settings
from clippulse.sources.landing import MalformedFileError
from clippulse.sources.table import ConcurrentWriteError, TableNotFoundError
from clippulse.warehouse import FOLDERS, Warehouse

COMMANDS = [
    member
    for module in (batch, streams, reports)
    for member in vars(module).values()
    if isinstance(member, Command)
]

_SETTING_NAMES = [setting.name for setting in fields(Settings)]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = build_parser(_load_config_defaults(argv))
    options = parser.parse_args(argv)
    try:
        settings = Settings(**{name: getattr(options, name) for name in _SETTING_NAMES})
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("clippulse").setLevel(options.log_level)
    folders = {name: getattr(options, name) for name in FOLDERS}
    warehouse = Warehouse(get_session(), options.root, **folders)
    try:
        options.execute(Run(warehouse, settings, options.now, options))
    except (
        TableNotFoundError,
        SingleClassError,
        ConcurrentWriteError,
        FileExistsError,
        MalformedFileError,
    ) as error:
        print(f"clippulse: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser(defaults: Mapping[str, Any]) -> ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = ArgumentParser("clippulse", description=clippulse.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        help_text = command.execute.__doc__
        subparser = subparsers.add_parser(
            command.name, help=help_text, description=help_text, allow_abbrev=False
        )
        for name, kwargs in command.options:
            subparser.add_argument(name, **kwargs)
        _add_shared_options(subparser)
        subparser.set_defaults(execute=command.execute, **defaults)
    return parser


def _add_shared_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--config", metavar="FILE", help="TOML file with folders and settings"
    )
    parser.add_argument(
        "--now", type=moment, default=utc_now(), help="date or time of the run"
    )
    parser.add_argument(
        "--log-level", choices=("DEBUG", "INFO", "WARNING"), default="INFO"
    )
    folder_group = parser.add_argument_group("folders")
    folder_group.add_argument(
        "--root", default="data", help="holds all the others (default: data)"
    )
    for name in FOLDERS:
        folder_group.add_argument(f"--{name}", metavar="PATH")
    settings_group = parser.add_argument_group("settings")
    kwargs_by_type = {
        bool: {"action": BooleanOptionalAction},
        timedelta: {"type": duration},
    }
    for setting in fields(Settings):
        setting_type = type(setting.default)
        settings_group.add_argument(
            f"--{setting.name.replace('_', '-')}",
            default=setting.default,
            help=f"{setting.metadata['help']} (default: {setting.default})",
            **kwargs_by_type.get(setting_type, {"type": setting_type}),
        )


def _load_config_defaults(argv: Sequence[str] | None) -> dict[str, Any]:
    """Load the ``--config`` file, converting non-booleans to strings so argparse parses them."""
    config_parser = ArgumentParser("clippulse", add_help=False, allow_abbrev=False)
    config_parser.add_argument("--config", type=Path)
    path = config_parser.parse_known_args(argv)[0].config
    if path is None:
        return {}
    try:
        config = tomllib.loads(path.read_text(encoding="utf-8"))
    except (OSError, tomllib.TOMLDecodeError) as error:
        config_parser.error(f"cannot read {path}: {error}")
    if unknown_keys := sorted(
        set(config) - {"root", "log_level", *FOLDERS, *_SETTING_NAMES}
    ):
        config_parser.error(f"{path} has unknown keys: {', '.join(unknown_keys)}")
    return {
        key: value if isinstance(value, bool) else str(value)
        for key, value in config.items()
    }
