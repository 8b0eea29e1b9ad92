"""Run a named corpus query: ``python -m trackatlas.llm NAME --data FOLDER [--output FOLDER]``."""

import argparse

from trackatlas.llm import queries
from trackatlas.session import get_session
from trackatlas.sources.scratch import OUTPUT_FOLDER_SETTING

QUERIES = {
    query.__name__: query
    for query in (
        queries.repeated_passages,
        queries.nearest_embeddings,
        queries.near_copies,
        queries.piece_encodings,
        queries.document_languages,
        queries.exact_copies,
        queries.toxicity_scores,
        queries.source_mix,
        queries.hilbert_shards,
        queries.document_tokens,
    )
}


def main() -> None:
    """Run a query and preview its result, or save the result and side outputs to ``--output``."""
    parser = argparse.ArgumentParser(
        "trackatlas.llm", description="Prepare a text corpus."
    )
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    parser.add_argument(
        "--output", help="folder for the result; without it, show some rows"
    )
    args, spark = parser.parse_args(), get_session()
    if args.output:
        spark.conf.set(OUTPUT_FOLDER_SETTING, args.output)
        QUERIES[args.name](spark, args.data).write.parquet(f"{args.output}/result")
    else:
        QUERIES[args.name](spark, args.data).show()


if __name__ == "__main__":
    main()
