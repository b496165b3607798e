"""Tests that CLI commands read tables and folders, accept options and write operator output."""

from tests.llm.support import make_documents, table
from tests.support import values
from wardlake.llm import warc
from wardlake.llm.__main__ import main
from wardlake.llm.queries import BYTE_TOKENIZER, get_tokenizer_path
from wardlake.llm.token_shards import read_token_shards
from wardlake.sources.folder import Folder


def test_commands_can_be_chained(spark, tmp_path):
    raw_dir, deduped_dir, shards_dir = (
        str(tmp_path / name) for name in ("raw", "unique", "shards")
    )
    make_documents(spark, [(1, "a"), (2, "b"), (3, "a")]).write.parquet(raw_dir)
    main(["dedup", raw_dir, deduped_dir])
    main(
        [
            "shard",
            deduped_dir,
            shards_dir,
            get_tokenizer_path(BYTE_TOKENIZER),
            "--end-id",
            "7",
        ]
    )
    assert values(read_token_shards(Folder(spark, shards_dir))) == [
        (1, 0, [64, 7]),
        (2, 2, [65, 7]),
    ]


def test_pages_are_archived_and_normalised(spark, tmp_path):
    pages_dir, archive_dir, indexed_dir = (
        str(tmp_path / name) for name in ("pages", "whole", "indexed")
    )
    table(
        spark, [(1, None, "<p>")], "page_id long, url string, html string"
    ).write.parquet(pages_dir)
    main(["archive", pages_dir, archive_dir])
    main(["normalise-warc", archive_dir, indexed_dir])
    assert values(warc.read_records(Folder(spark, indexed_dir)), "payload") == [
        (b"<p>",)
    ]
