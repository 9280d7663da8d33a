"""Types and helpers for defining CLI subcommands."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame

from clippulse.functions.clock import to_utc_date
from clippulse.reports.dashboard import MAX_TABLE_ROWS
from clippulse.settings import Settings
from clippulse.warehouse import Warehouse

# An option's name and its keyword arguments for ``ArgumentParser.add_argument``.
Option = tuple[str, dict[str, Any]]


@dataclass(frozen=True)
class Run:
    """Runtime context passed to a command. ``options`` holds its parsed arguments."""

    warehouse: Warehouse
    settings: Settings
    now: datetime
    options: Namespace

    @property
    def day(self) -> date:
        """The UTC date of the run."""
        return to_utc_date(self.now)

    def read(self, table: str) -> DataFrame:
        """Read a warehouse table."""
        return self.warehouse.table(table).read()


@dataclass(frozen=True)
class Command:
    """A subcommand that takes its name and help text from its function's name and docstring."""

    execute: Callable[[Run], None]
    options: tuple[Option, ...]

    @property
    def name(self) -> str:
        """The subcommand name used on the command line."""
        return self.execute.__name__.replace("_", "-")


def command(*options: Option) -> Callable[[Callable[[Run], None]], Command]:
    """Return a decorator that turns a function into a subcommand with the given options."""
    return lambda func: Command(func, options)


def option(name: str, **kwargs: Any) -> Option:
    """Declare an option using the arguments of ``ArgumentParser.add_argument``."""
    return name, kwargs


def moment(text: str) -> datetime:
    """Parse an ISO date or datetime, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def duration(text: str) -> timedelta:
    """Parse a duration such as ``"10 minutes"`` or ``"1h"``; a bare integer means seconds."""
    return pd.Timedelta(f"{text}s" if text.isdigit() else text).to_pytimedelta()


def show(title: str, df: DataFrame) -> None:
    """Print a title and the first rows of a DataFrame."""
    print(title)
    df.show(MAX_TABLE_ROWS, truncate=40)
