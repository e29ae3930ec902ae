"""Command-line interface that runs one corpus query and writes its full result."""

from argparse import ArgumentParser
from collections.abc import Sequence

from starworks.llm.queries import QUERIES
from starworks.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = ArgumentParser(
        prog="python -m starworks.llm", description="Process a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        summary = query.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(query.__name__, help=summary)
        subparser.add_argument(
            "corpus", help="folder with documents.parquet and its other tables"
        )
        subparser.add_argument(
            "output", help="new folder to write the result to, as Parquet"
        )
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    options.query(build_session(), options.corpus).write.parquet(options.output)


if __name__ == "__main__":
    main()
