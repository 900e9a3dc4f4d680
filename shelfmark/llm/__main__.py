"""Run one corpus operator with its default settings: ``python -m shelfmark.llm --help``."""

import argparse
from collections.abc import Sequence

from shelfmark.llm import queries
from shelfmark.session import build_session

COMMANDS = (
    queries.quality_verdicts,
    queries.near_duplicates,
    queries.secret_spans,
    queries.predicted_languages,
    queries.fingerprints,
    queries.token_counts,
    queries.piece_ids,
    queries.source_mix,
    queries.shard_plan,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m shelfmark.llm", description=queries.__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=query.__doc__
        )
        subparser.add_argument(
            "--tables", required=True, help="the folder with documents.parquet"
        )
        subparser.add_argument(
            "--target", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.tables).write.parquet(args.target)


if __name__ == "__main__":
    main()
