"""CLI for corpus jobs: ``python -m kerbflow.llm JOB TABLES [--output FOLDER]``."""

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from kerbflow.llm import jobs
from kerbflow.session import build_session
from kerbflow.sources.outputs import save

JOBS = {
    job.__name__: job
    for job in (
        jobs.document_languages,
        jobs.quality_verdicts,
        jobs.toxicity_scores,
        jobs.simhash_groups,
        jobs.benchmark_contamination,
        jobs.secret_findings,
        jobs.bpe_round_trip,
        jobs.ring_shards,
        jobs.token_records,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a single job, creating a SparkSession if none is provided."""
    parser = argparse.ArgumentParser(
        "kerbflow.llm", description="Prepare a text corpus on Spark."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data_dir", help="the folder of corpus tables")
    parser.add_argument(
        "--output", help="where to write; without it, the first rows are shown"
    )
    parser.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="give one of the job's parameters a value in JSON",
    )
    options = parser.parse_args(argv)

    job = JOBS[options.job]
    job_kwargs = {name: json.loads(value) for name, value in options.set}
    if "output_dir" in inspect.signature(job).parameters:
        job_kwargs["output_dir"] = options.output
    result_df = job(spark or build_session(), options.data_dir, **job_kwargs)
    if options.output:
        save(result_df, f"{options.output}/result")
    else:
        result_df.show()


if __name__ == "__main__":
    main()
