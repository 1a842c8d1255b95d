"""Run a text query on a directory of the standard tables and write the result as Parquet."""

import argparse

from slotcast.llm import queries
from slotcast.session import build_session

QUERIES = {
    "pages": queries.page_texts,
    "quality": queries.fertility_verdicts,
    "languages": queries.language_predictions,
    "perplexity": queries.perplexity_verdicts,
    "exact-copies": queries.exact_copies,
    "near-copies": queries.near_copies,
    "passages": queries.repeated_passages,
    "mix": queries.mix_rates,
    "pieces": queries.piece_round_trips,
}


def main() -> None:
    """Parse command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(prog="python -m slotcast.llm", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master URL; by default that of spark-submit, or this machine",
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args()
    QUERIES[args.query](build_session(args.master), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
