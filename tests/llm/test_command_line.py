import pytest

from gigsheet.llm.__main__ import main
from gigsheet.llm.queries import filter_urls
from gigsheet.sources.commits import read_published
from tests.support.compare import assert_same_rows


def test_help_lists_only_corpus_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert "group_near_duplicates" in help_text and "90%" in help_text
    assert "job_top_shows" not in help_text and "read_corpus" not in help_text


def test_command_writes_query_results(spark, tiny_dir, tmp_path):
    main(["filter_urls", "--input", tiny_dir, "--result", str(tmp_path)])
    saved_rows = read_published(spark, str(tmp_path)).collect()
    assert saved_rows
    assert_same_rows(saved_rows, filter_urls(spark, tiny_dir).collect())
