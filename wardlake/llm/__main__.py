"""Command-line interface: `python -m wardlake.llm <command> <source> <target> ...`.

`source` is a Parquet table, or a folder of archives for `normalise-warc`. `target` is a new folder.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardlake.clock import Clock
from wardlake.llm import bpe, chat, language_model, repeats, toxicity, warc
from wardlake.llm.decontamination import MIN_CONTAINMENT, drop_contaminated
from wardlake.llm.exact_dedup import drop_exact_duplicates
from wardlake.llm.near_dedup import MinHash, drop_near_duplicates
from wardlake.llm.token_shards import write_token_shards
from wardlake.llm.transducer import MergeList
from wardlake.session import build_session
from wardlake.sources.folder import Folder


def _table(path: str) -> DataFrame:
    return build_session().read.parquet(path)


def _folder(path: str) -> Folder:
    return Folder(build_session(), path)


def drop_toxic(
    source: str, target: str, labels: str, threshold=toxicity.THRESHOLD
) -> None:
    """Fit a toxicity model using a table of labels and drop the documents it flags."""
    model = toxicity.fit_toxicity(_table(source), _table(labels))
    toxicity.drop_toxic(_table(source), model, threshold).write.parquet(target)


def dedup(source: str, target: str) -> None:
    """Deduplicate documents that are identical apart from whitespace."""
    drop_exact_duplicates(_table(source)).write.parquet(target)


def near_dedup(
    source: str,
    target: str,
    shingle_words=MinHash.shingle_words,
    percent=MinHash.percent,
) -> None:
    """Keep one document from each cluster of near-duplicates."""
    drop_near_duplicates(_table(source), MinHash(shingle_words, percent)).write.parquet(
        target
    )


def decontaminate(
    source: str, target: str, benchmark: str, containment=MIN_CONTAINMENT
) -> None:
    """Drop documents that overlap with an item in a benchmark table."""
    decontaminated = drop_contaminated(
        _table(source), _table(benchmark), min_containment=containment
    )
    decontaminated.write.parquet(target)


def remove_repeats(source: str, target: str, length=repeats.MIN_REPEAT_BYTES) -> None:
    """Remove long repeated substrings from the documents."""
    repeats.remove_repeats(_table(source), length).write.parquet(target)


def score(source: str, target: str, training: str) -> None:
    """Score the documents with a language model fitted on a table of training documents."""
    model = language_model.fit_language_model(_table(training))
    language_model.score_documents(_table(source), model).write.parquet(target)


def encode(source: str, target: str, tokenizer: str) -> None:
    """Encode the documents as token ids using a byte-level BPE tokenizer file."""
    bpe.encode(_table(source), MergeList.load(tokenizer)).write.parquet(target)


def shard(source: str, target: str, tokenizer: str, end_id=2) -> None:
    """Write the documents' token ids as ORC shards, ordered by document id."""
    write_token_shards(_table(source), _folder(target), tokenizer, end_id)


def format_chats(source: str, target: str) -> None:
    """Render a chat event log, or a table of completed turns, as text with loss spans."""
    df = _table(source)
    event_log = (
        df
        if {"message_id", "seq", "kind"} <= set(df.columns)
        else chat.turns_to_event_log(df)
    )
    chat.format_conversations(event_log).write.parquet(target)


def archive(source: str, target: str) -> None:
    """Write a table of pages as WARC files."""
    warc.write_archives(_table(source), _folder(target), Clock.current())


def normalise_warc(source: str, target: str) -> None:
    """Rewrite WARC files with one gzip member per record and an offset index for each file."""
    warc.normalise_archives(warc.list_archives(_folder(source)), _folder(target))


COMMANDS = (
    *(archive, normalise_warc, drop_toxic, dedup, near_dedup, decontaminate),
    *(remove_repeats, score, encode, shard, format_chats),
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Required parameters become positional arguments; the rest become options."""
    parser = argparse.ArgumentParser(
        "wardlake.llm", description="Prepare text for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters.values():
            if (default := parameter.default) is parameter.empty:
                subparser.add_argument(parameter.name)
            else:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag, type=type(default), default=default, help=f"({default})"
                )
    options = vars(parser.parse_args(argv))
    options.pop("command")(**options)


if __name__ == "__main__":
    main()
