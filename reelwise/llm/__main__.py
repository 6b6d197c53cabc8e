"""The command line: ``python -m reelwise.llm <job> --input FOLDER [--result FOLDER]``."""

import sys

from reelwise import cli
from reelwise.llm import jobs

COMMANDS = (
    jobs.quality_report,
    jobs.language_report,
    jobs.near_duplicate_report,
    jobs.secret_report,
    jobs.target_likeness,
    jobs.sequence_layout,
    jobs.sampled_segmentations,
    jobs.formatted_conversations,
    jobs.archive_report,
    jobs.best_matches,
)

if __name__ == "__main__":
    sys.exit(
        cli.main(jobs={job.__name__: job for job in COMMANDS}, program="reelwise.llm")
    )
