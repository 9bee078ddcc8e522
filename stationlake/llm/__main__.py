"""Run one corpus query over a data folder and write its result as Parquet."""

import argparse
import inspect

from stationlake.llm import queries
from stationlake.session import get_session


def main(argv: list[str] | None = None) -> None:
    jobs = dict(
        inspect.getmembers(queries, lambda member: inspect.getmodule(member) is queries)
    )
    parser = argparse.ArgumentParser(
        prog="python -m stationlake.llm", description=__doc__
    )
    parser.add_argument("query", choices=jobs)
    parser.add_argument(
        "data_dir", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    arguments = parser.parse_args(argv)
    jobs[arguments.query](get_session(), arguments.data_dir).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
