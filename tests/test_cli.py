"""End-to-end CLI tests, from landed JSON files to a published data mart."""

import json
import os
import subprocess
import sys
from pathlib import Path
from ledgermart.specs import load_spec_sql
from tests.support import assert_matches_sql


def land(folder, *responses):
    folder.mkdir()
    (folder / "responses.json").write_text(
        "\n".join(json.dumps(response, default=str) for response in responses)
    )
    return str(folder)


def test_query_matches_sql_with_ascii_jvm_encoding(spark, datasets, tmp_path):
    data_dir = datasets("sf0.001")
    output_dir = str(tmp_path / "blocks")
    command = [
        sys.executable,
        "-m",
        "ledgermart",
        "query",
        "normalize_blocks",
        "--dataset",
        data_dir,
    ]
    ascii_jvm_env = {
        "JAVA_TOOL_OPTIONS": "-Dfile.encoding=US-ASCII",
        "PYTHONPATH": str(Path(__file__).parents[1]),
    }
    subprocess.run(
        [*command, "--output", output_dir],
        env=os.environ | ascii_jvm_env,
        cwd=tmp_path,
        check=True,
        timeout=300,
    )
    assert_matches_sql(
        spark.read.parquet(output_dir), data_dir, load_spec_sql("normalize_blocks")
    )
