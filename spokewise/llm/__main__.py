"""Run one corpus query on a folder of Parquet tables: ``python -m spokewise.llm``."""

import argparse
from collections.abc import Sequence

from spokewise.llm.queries import QUERIES
from spokewise.session import build_session
from spokewise.sources.workspace import temporary_tables


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query and show its first rows, or save the full result as Parquet."""
    parser = argparse.ArgumentParser(
        "spokewise.llm", description="Prepare a text corpus on Spark."
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("--data-dir", required=True, help="folder of the input tables")
    parser.add_argument(
        "--save", help="write the result to this new folder instead of showing it"
    )
    args = parser.parse_args(argv)

    spark = build_session()
    with temporary_tables(spark):
        result = QUERIES[args.query](spark, args.data_dir)
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show()


if __name__ == "__main__":
    main()
