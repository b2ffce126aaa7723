import re
from pathlib import Path

from blotter import llm
from blotter.llm.queries import read_corpus_table


def test_readme_example_runs(spark, tiny_dir, tmp_path, capsys):
    tables = {
        "docs": "documents",
        "labels": "labels",
        "benchmark": "benchmark",
        "pages": "pages",
    }
    dataframes = {
        name: read_corpus_table(spark, tiny_dir, table)
        for name, table in tables.items()
    }
    readme = Path(llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    [example] = re.findall(r"```python\n(.*?)```", readme, re.S)
    exec(example, {"spark": spark, "folder": str(tmp_path), **dataframes})
    assert "perplexity" in capsys.readouterr().out
    assert len(list(tmp_path.glob("shards/shard=*"))) == 4
