"""Command-line interface: ``python -m touchline list`` and ``python -m touchline JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import os
from collections.abc import Callable, Sequence

from touchline.catalogue import JOBS
from touchline.session import build_session
from touchline.sinks.tables import CatalogStore, DatabaseStore, Store

# Database credentials are read from environment variables to keep them off the command line.
CREDENTIAL_ENV_VARS = {"user": "TOUCHLINE_DB_USER", "password": "TOUCHLINE_DB_PASSWORD"}


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0].replace("``", "")


def _read_credentials() -> dict[str, str]:
    return {
        key: os.environ[env_var]
        for key, env_var in CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }


def _resolve_store(target: str) -> Store | str:
    if target.startswith("jdbc:"):
        return DatabaseStore(target, _read_credentials())
    return (
        CatalogStore(target.removeprefix("catalog:"))
        if target.startswith("catalog:")
        else target
    )


def _add_job_options(job_parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI option for each job-specific parameter."""
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        flag = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if parameter.name == "properties":
            job_parser.set_defaults(properties=_read_credentials())
        elif "Store" in parameter.annotation:
            job_parser.add_argument(
                flag,
                type=_resolve_store,
                help="a folder, catalog:DATABASE or a JDBC address",
            )
        elif default is False:
            job_parser.add_argument(flag, action="store_true")
        elif default is None:
            job_parser.add_argument(flag)
        else:
            job_parser.add_argument(
                flag, type=type(default), default=default, help="default: %(default)s"
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="touchline", description="Football tables from saved feeds and pages."
    )
    subparsers = parser.add_subparsers(
        dest="job", required=True, metavar="JOB", help="a job's name, or list"
    )
    subparsers.add_parser("list")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        job_parser = subparsers.add_parser(
            name, description=description, formatter_class=argparse.RawTextHelpFormatter
        )
        job_parser.add_argument(
            "data_dir", help="the folder that holds the archive's tables"
        )
        job_parser.add_argument(
            "--output",
            help="write the result to a new Parquet folder instead of showing its start",
        )
        _add_job_options(job_parser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(_build_parser().parse_args(argv))
    name = arguments.pop("job")
    output_path = arguments.pop("output", None)
    if name == "list":
        print(
            "\n".join(
                f"{job_name:28}{_get_job_summary(job)}"
                for job_name, job in JOBS.items()
            )
        )
        return
    result_df = JOBS[name](build_session(), **arguments)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=False)


if __name__ == "__main__":
    main()
