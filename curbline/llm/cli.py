"""CLI to run a text preprocessing job on a data directory."""

import argparse
import inspect
from collections.abc import Sequence

from curbline.llm import jobs
from curbline.session import build_session

_JOBS = [
    jobs.apply_quality_rules,
    jobs.deduplicate_lines,
    jobs.group_near_duplicates,
    jobs.find_benchmark_overlap,
    jobs.flag_toxic_documents,
    jobs.score_language,
    jobs.count_document_tokens,
    jobs.format_chat_examples,
    jobs.pack_sequences,
    jobs.reshard_documents,
]

# Each job exposes only the directory options that appear in its signature.
_DIR_OPTION_HELP = {
    "tokenizer_dir": "the folder of the tokenizer files, by default TOKENIZER_DIR",
    "cache_dir": "where token counts are kept from one run to the next",
    "output_dir": "a new folder for the rewritten shard files and their manifest",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job given in ``argv``, which defaults to ``sys.argv[1:]``."""
    arguments = vars(_build_parser().parse_args(argv))
    job = arguments.pop("job")
    output_path = arguments.pop("table")
    result = job(build_session(), **arguments)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m curbline.llm",
        description="Prepare text for training language models.",
    )
    commands = parser.add_subparsers(metavar="job", required=True)
    for job in _JOBS:
        description = inspect.getdoc(job)
        command = commands.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder of the input tables")
        command.add_argument(
            "table", nargs="?", help="a new table for the result, else a preview"
        )
        for name, help_text in _DIR_OPTION_HELP.items():
            if name in inspect.signature(job).parameters:
                command.add_argument(f"--{name.replace('_', '-')}", help=help_text)
    return parser
