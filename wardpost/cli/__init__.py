"""Load, queue, mail and report hospital account requests.

Pass @file to read options from a file. Each line may contain multiple options.
"""

import argparse
import shlex
from collections.abc import Sequence

from wardpost.cli.commands import COMMANDS
from wardpost.cli.options import OPTIONS, CommandContext
from wardpost.settings import MissingSettingError


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. If a setting or folder is missing, exit with status 2 before writing anything."""
    parser = _build_parser()
    call = parser.parse_args(argv, CommandContext())
    command, _ = COMMANDS[call.command]
    try:
        command(call)
    except (MissingSettingError, FileNotFoundError, FileExistsError) as exc:
        parser.error(str(exc))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardpost", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.convert_arg_line_to_args = lambda line: shlex.split(line, comments=True)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (command, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for option in options:
            subparser.add_argument(
                f"--{option}",
                required="default" not in OPTIONS[option],
                **OPTIONS[option],
            )
    return parser
