"""Apply one operator to the whole tables of a corpus folder, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from cotrend.llm import queries
from cotrend.session import create_local_session, submitted_session

COMMANDS = {
    "contamination": queries.benchmark_contamination,
    "copies": queries.exact_copies,
    "near-copies": queries.near_copies,
    "quality": queries.quality_scores,
    "languages": queries.document_languages,
    "toxicity": queries.toxicity_severity,
    "pseudonyms": queries.pseudonymised_documents,
    "tokens": queries.document_tokens,
    "chat": queries.formatted_conversations,
    "archive": queries.archived_pages,
    "resample": queries.resampled_documents,
    "prefixes": queries.shared_prefixes,
    "pack": queries.training_sequences,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cotrend.llm", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine rather than under spark-submit",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, query in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--inputs", required=True, help="folder of the corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    args = parser.parse_args(argv)
    spark = create_local_session(args.local) if args.local else submitted_session()
    COMMANDS[args.command](spark, args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
