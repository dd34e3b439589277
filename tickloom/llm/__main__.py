"""``python -m tickloom.llm``: run a predefined pipeline on a corpus directory."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tickloom.llm import runs
from tickloom.session import build_session

RUNS = {
    name: function
    for name, function in inspect.getmembers(runs, inspect.isfunction)
    if function.__module__ == runs.__name__
    and "folder" in inspect.signature(function).parameters
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the named pipeline and either write the result to a new Parquet directory or print its first rows."""
    parser = argparse.ArgumentParser(
        prog="python -m tickloom.llm", description=main.__doc__
    )
    parser.add_argument("name", choices=RUNS)
    parser.add_argument(
        "--corpus", required=True, help="folder that holds the tables as <name>.parquet"
    )
    parser.add_argument("--save-to", help="new Parquet folder for the result")
    args = parser.parse_args(arguments)
    result = RUNS[args.name](build_session(), args.corpus)
    if args.save_to:
        result.write.parquet(args.save_to)
    else:
        result.show()


if __name__ == "__main__":
    main()
