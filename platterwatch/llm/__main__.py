"""Run one of the ready-made corpus queries over a folder of tables."""

import inspect
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from platterwatch.llm import queries
from platterwatch.session import build_session

QUERIES = (
    queries.repeated_passages,
    queries.toxicity_scores,
    queries.near_duplicate_components,
    queries.exact_duplicate_groups,
    queries.benchmark_contamination,
    queries.quality_scores,
    queries.document_licenses,
    queries.packed_pieces,
    queries.token_file_contents,
    queries.chat_windows,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in ``argv`` and write its full result as Parquet."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    query_help = "\n".join(
        f"{name}\n    {inspect.getdoc(query)}"
        for name, query in queries_by_name.items()
    )
    parser = ArgumentParser(
        description=__doc__,
        epilog=query_help,
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=queries_by_name, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument(
        "--tables", required=True, help="the folder that holds the tables"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    queries_by_name[args.name](
        build_session(f"platterwatch {args.name}"), args.tables
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
