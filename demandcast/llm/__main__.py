"""Command-line interface for the corpus queries: `python -m demandcast.llm --help`."""

import argparse

from demandcast.llm.queries import QUERIES
from demandcast.session import build_session

parser = argparse.ArgumentParser(
    prog="demandcast.llm", description="Apply one corpus operator to all documents."
)
commands = parser.add_subparsers(required=True, metavar="query")
for query in QUERIES:
    command = commands.add_parser(
        query.__name__, help=query.__doc__, description=query.__doc__
    )
    command.add_argument("data_dir", help="folder with the Parquet tables")
    command.add_argument("result_dir", help="new folder for the result, as Parquet")
    command.set_defaults(query=query)
options = parser.parse_args()
options.query(build_session(), options.data_dir).write.parquet(options.result_dir)
