"""Run one corpus job and write its result as Parquet."""

import argparse

from martloom.llm import jobs
from martloom.session import build_session

JOBS = {
    "chat": jobs.run_chat_formatting,
    "search": jobs.run_vector_search,
    "boilerplate": jobs.run_boilerplate_removal,
    "quality": jobs.run_quality_checks,
    "sharding": jobs.build_shard_manifest,
    "language": jobs.run_language_identification,
    "simhash": jobs.run_simhash_clustering,
    "mixing": jobs.run_document_mixing,
    "packing": jobs.build_packing_manifest,
    "licenses": jobs.build_license_report,
    "repair": jobs.run_conversation_repair,
    "extraction": jobs.run_text_extraction,
    "lexical": jobs.find_benchmark_matches,
}


def main(argv: list[str] | None = None) -> None:
    job_list = "\n".join(f"{name:13}{job.__doc__}" for name, job in JOBS.items())
    parser = argparse.ArgumentParser(
        "martloom.llm",
        description=__doc__,
        epilog=job_list,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("input_dir", help="folder of the input tables")
    parser.add_argument("output_dir", help="new folder for the result")
    parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine instead of the submitted cluster",
    )
    options = parser.parse_args(argv)
    spark = build_session(f"martloom {options.job}", options.local_cores)
    JOBS[options.job](spark, options.input_dir).write.parquet(options.output_dir)


if __name__ == "__main__":
    main()
