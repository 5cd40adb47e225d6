"""Run one corpus operator over a folder's ``documents`` and write its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from termlens.llm import queries
from termlens.session import build_session

_QUERIES = (
    queries.language_id,
    queries.exact_dedup,
    queries.simhash_near_dedup,
    queries.license_scan,
    queries.personal_data,
    queries.token_counts,
    queries.sentencepiece_encoding,
    queries.sequence_packing,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = ArgumentParser(prog="python -m termlens.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="folder that holds documents.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.add_argument(
            "--master", help="Spark master; by default spark-submit's"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(args.master), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
