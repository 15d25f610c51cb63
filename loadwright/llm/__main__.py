"""Run one of the text jobs on a data folder and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from loadwright.llm.jobs import JOBS
from loadwright.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m loadwright.llm", description=__doc__
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet and the job's other tables",
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    jobs[args.job](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
