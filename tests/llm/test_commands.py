"""Test the CLI commands for the text processing jobs."""

import pyarrow.parquet as pq
import pytest

from tastemill import cli
from tastemill.llm.commands import COMMANDS
from tests.llm.texts import BYTE_TOKENIZER, create_documents_df, encode_text


@pytest.mark.parametrize("command", COMMANDS)
def test_help_includes_command_docstring(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command.__name__.replace("_", "-"), "--help"], commands=COMMANDS)
    assert command.__doc__.split()[0] in capsys.readouterr().out


def test_pack_accepts_custom_tokenizer(spark, tmp_path):
    create_documents_df(spark, [(1, "Two  words"), (2, None)]).write.parquet(
        f"{tmp_path}/docs"
    )
    args = ["pack", f"{tmp_path}/docs", BYTE_TOKENIZER, "50256", "--window", "16"]
    cli.main([*args, "--save", f"{tmp_path}/packed"], spark, COMMANDS)
    (sequence,) = pq.read_table(tmp_path / "packed").to_pylist()
    assert sequence["lengths"] == [
        len(encode_text("Two  words", BYTE_TOKENIZER)) + 1,
        1,
    ]
