"""Command-line interface for the built-in corpus queries."""

import argparse
import inspect
from collections.abc import Sequence

from ebbwatch.llm import queries
from ebbwatch.session import build_session

_QUERIES = (
    queries.page_texts,
    queries.quality_verdicts,
    queries.quality_rule_ablations,
    queries.near_duplicate_groups,
    queries.repeat_removal,
    queries.benchmark_leaks,
    queries.personal_data,
    queries.license_labels,
    queries.source_mix,
    queries.shard_assignment,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and write its full result to Parquet. Existing output is never overwritten."""
    parser = argparse.ArgumentParser(
        "ebbwatch.llm", description="Prepare training data on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        doc = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            query.__name__, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "--data-dir", required=True, help="folder with the corpus's tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new Parquet folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.data_dir).write.parquet(args.output)
