"""Write a report on a corpus as Parquet: ``python -m reelkin.llm REPORT CORPUS OUTPUT``."""

import argparse

from reelkin.llm import jobs
from reelkin.session import build_session
from reelkin.sources.results import write_results

REPORTS = {
    "contamination": jobs.contamination_report,
    "language-model": jobs.language_model_report,
    "near-copies": jobs.near_copy_report,
    "packing": jobs.packing_report,
    "personal-data": jobs.personal_data_report,
    "quality": jobs.quality_report,
    "secrets": jobs.secret_report,
    "tokens": jobs.token_report,
}

if __name__ == "__main__":
    parser = argparse.ArgumentParser(prog="python -m reelkin.llm", description=__doc__)
    parser.add_argument("report", choices=REPORTS)
    parser.add_argument(
        "corpus", help="the folder of documents.parquet and the other tables"
    )
    parser.add_argument("output", help="a new folder")
    arguments = parser.parse_args()
    write_results(
        REPORTS[arguments.report](build_session(), arguments.corpus), arguments.output
    )
