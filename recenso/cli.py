"""Command-line interface for running jobs. Arguments are derived from each job's function signature."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from types import ModuleType

import recenso
from recenso.session import build_session

_ARGUMENT_TYPES = {str: str, str | None: str, int: int, float: float}


def build_parser(jobs: ModuleType = recenso) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function in `jobs.__all__`."""
    parser = argparse.ArgumentParser(prog=jobs.__package__, description=jobs.__doc__)
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name in jobs.__all__:
        job = getattr(jobs, name)
        description = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in inspect.signature(job).parameters.values():
            arg_type = _ARGUMENT_TYPES.get(parameter.annotation)
            if arg_type and parameter.default is parameter.empty:
                command.add_argument(parameter.name, type=arg_type)
            elif arg_type:
                option = f"--{parameter.name.replace('_', '-')}"
                # Streaming jobs checkpoint to the warehouse, so a new warehouse would restart them from scratch.
                required = name.startswith("stream_") and parameter.name == "warehouse"
                hint = "required" if required else "default: %(default)s"
                command.add_argument(
                    option,
                    type=arg_type,
                    default=parameter.default,
                    required=required,
                    help=hint,
                )
        command.add_argument(
            "--save",
            metavar="PATH",
            help="store the whole result as Parquet in this new folder",
        )
        command.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=50,
            help="rows to print if it isn't stored",
        )
    return parser


class _ErrorTrackingHandler(logging.StreamHandler):
    """Log handler that prints records and tracks whether an error was logged."""

    seen = False

    def emit(self, record: logging.LogRecord) -> None:
        self.seen |= record.levelno >= logging.ERROR
        super().emit(record)


def main(argv: Sequence[str] | None = None, jobs: ModuleType = recenso) -> int:
    """Run one job. Return exit code 1 if it logs an error, such as a rejected load, so schedulers detect it."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = getattr(jobs, options.pop("job"))
    output_path = options.pop("save")
    num_rows = options.pop("show")
    logger = logging.getLogger("recenso")
    error_handler = _ErrorTrackingHandler()
    logger.setLevel(logging.INFO)
    logger.addHandler(error_handler)
    try:
        result_df = job(build_session(), **options)
    finally:
        logger.removeHandler(error_handler)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=False)
    return int(error_handler.seen)
