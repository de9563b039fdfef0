import hashlib
import json

import pytest

from hearthbook import jobs
from hearthbook.sources.warehouse import Warehouse
from hearthbook.tables import DROP_FILES, REVIEW_ROWS
from tests.support import values


def test_uploads_and_pulls_are_ingested_unchanged_once_and_only_when_complete(
    spark, tmp_path, work_dir
):
    inbox = tmp_path / "inbox"
    texts = {1: "﻿a,b\r\n1,2\n", 2: "", 3: "stray", 4: "still being copied"}
    manifest = [
        {
            "file_id": n,
            "file_path": "a/.DS_Store",
            "stored_as": f"{n}",
            "size": len(text.encode()),
        }
        for n, text in texts.items()
    ]
    pull_metadata = '"a/b",2024-01-05T23:30:00.000001Z'
    files = {f"uploads/{n}": text[:9] if n == 4 else text for n, text in texts.items()}
    files["uploads.json"] = "\n".join(map(json.dumps, manifest + manifest[:1]))
    files["pulls/7.csv"] = (
        f"7,1,{pull_metadata}\r\n" * 2 + f'7,5,{pull_metadata},"",,"x,""y""\n"'
    )
    for path, text in files.items():
        (inbox / path).parent.mkdir(parents=True, exist_ok=True)
        (inbox / path).write_bytes(text.encode())

    def ingest_and_collect_digests():
        files_df = jobs.land_inbox(spark, str(inbox), work_dir).filter("kind = 'file'")
        return values(files_df, "delivery_id", "text_digest")

    digests = [
        (n, hashlib.sha256(text.encode()).hexdigest()) for n, text in texts.items()
    ]
    assert ingest_and_collect_digests() == digests[:3]
    (inbox / "uploads/4").write_text(texts[4])
    assert ingest_and_collect_digests() == digests
    warehouse = Warehouse(spark, str(inbox), work_dir)
    assert dict(values(warehouse.read(DROP_FILES), "file_id", "file_text")) == texts
    rows = values(
        warehouse.read(REVIEW_ROWS),
        "row_no",
        "tab_name",
        "unix_micros(pulled_at)",
        "cells",
    )
    pulled_at_micros = 1_704_497_400_000_001
    assert rows == [
        (1, "a/b", pulled_at_micros, []),
        (5, "a/b", pulled_at_micros, ["", None, 'x,"y"\n']),
    ]

    (inbox / "drop").mkdir()
    with pytest.raises(ValueError, match="same ids"):
        jobs.land_inbox(spark, str(inbox), work_dir)
