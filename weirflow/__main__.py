"""Run a job from the command line: ``python -m weirflow JOB DATA_DIR [--set NAME=JSON] [--result PATH]``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import UTC, datetime

from weirflow.jobs import JOBS
from weirflow.models.families import TrainingBudget
from weirflow.plans.controllers import Stores
from weirflow.session import build_session
from weirflow.sources.requests import TagRequest


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_tag_request(fields: dict) -> TagRequest:
    return TagRequest(
        **fields
        | {
            "start": _parse_timestamp(fields["start"]),
            "end": _parse_timestamp(fields["end"]),
        }
    )


# Builders for options that are not plain JSON values.
_OPTION_BUILDERS = {
    "effort": lambda fields: TrainingBudget(**fields),
    "stores": lambda fields: Stores(**fields),
    "request": _parse_tag_request,
}
_OPTION_BUILDERS |= dict.fromkeys(("start", "end", "as_of"), _parse_timestamp)


def _parse_option(text: str) -> tuple[str, object]:
    """Parse ``NAME=JSON`` into a job keyword argument. A value that is not valid JSON is treated as a string."""
    name, _, raw_value = text.partition("=")
    try:
        value = json.loads(raw_value)
    except json.JSONDecodeError:
        value = raw_value
    return name, _OPTION_BUILDERS[name](value) if name in _OPTION_BUILDERS else value


def _build_parser() -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name:<30}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="weirflow",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder that holds the Parquet tables"
    )
    parser.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=JSON",
        help="a job option",
    )
    parser.add_argument(
        "--result",
        metavar="PATH",
        help="write the result there as Parquet instead of showing it",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    result = JOBS[args.job](build_session(), args.data_dir, **dict(args.set))
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show()


if __name__ == "__main__":
    main()
