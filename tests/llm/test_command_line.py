"""Tests for the corpus operator CLI."""

from reelmark.llm.__main__ import main
from reelmark.llm.token_files import read_token_files
from tests.tables import read_rows


def test_writes_output_and_refuses_to_overwrite(corpus, tmp_path, capsys):
    args = ["bpe", corpus.folder, str(tmp_path / "out")]
    assert (main(args), main(args)) == (0, 1)
    assert len(read_rows(tmp_path / "out")) == corpus.documents.count()
    assert "exists already" in capsys.readouterr().err


def test_token_files_append_end_id_to_each_document(spark, corpus, tmp_path):
    assert (
        main(["token-files", corpus.folder, str(tmp_path / "out"), "--end-id", "50256"])
        == 0
    )
    last_ids = {
        row.ids[-4:] for row in read_token_files(spark, str(tmp_path / "out")).collect()
    }
    assert last_ids == {(50_256).to_bytes(4, "little")}
