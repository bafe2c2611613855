"""Command-line entry point: ``python -m tidegate.llm QUERY DATA_DIR OUTPUT``."""

import argparse
from collections.abc import Sequence

from tidegate.llm import queries
from tidegate.session import get_cli_session

QUERIES = (
    queries.quality_votes,
    queries.quality_grades,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.near_duplicate_groups,
    queries.repeated_substrings,
    queries.repeated_line_runs,
    queries.benchmark_contamination,
    queries.source_mix,
    queries.token_file_index,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the standard corpus queries and write its result to a new Parquet table."""
    parser = argparse.ArgumentParser(
        prog="tidegate.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=query.__doc__
        )
        subparser.add_argument(
            "data_dir", help="the folder of documents, labels and benchmark"
        )
        subparser.add_argument("output", help="a path that does not exist yet")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(get_cli_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
