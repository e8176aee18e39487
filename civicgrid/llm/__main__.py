"""Run one corpus job on a data folder and store its result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from civicgrid.llm import jobs
from civicgrid.session import build_session
from civicgrid.sources import store

JOBS = {
    job.__name__: job
    for job in (
        jobs.page_texts,
        jobs.document_languages,
        jobs.document_licenses,
        jobs.near_duplicate_groups,
        jobs.repeated_passages,
        jobs.embedding_duplicates,
        jobs.nearest_embeddings,
        jobs.source_mix,
        jobs.packed_sequences,
        jobs.encoded_corpus,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the job."""
    parser = argparse.ArgumentParser(prog="civicgrid.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args(argv)

    job = JOBS[args.job]
    spark = SparkSession.getActiveSession() or build_session()
    options = (
        {"output_dir": args.output_dir} if "output_dir" in job.__annotations__ else {}
    )
    result_df = store.publish_table(
        job(spark, args.data_dir, **options), f"{args.output_dir}/{args.job}"
    )
    print(f"{args.job} gave {result_df.count()} rows; see {args.output_dir}")


if __name__ == "__main__":
    main()
