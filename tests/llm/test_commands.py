"""End-to-end tests for chained CLI commands. All texts, chat turns and secrets are synthetic."""

from __future__ import annotations

import pytest

from spokeline.llm.commands import main
from spokeline.llm.queries import tokenizer_file
from spokeline.llm.token_shards import read_token_shards
from tests.llm.corpus import row_multiset, generate_text, write_corpus


@pytest.fixture
def run(spark, tmp_path):
    """Run a command with an output directory named after it as the last argument; return its path."""

    def run_command(command: str, *args: str) -> str:
        assert main([command, *args, str(tmp_path / command)]) == 0
        return str(tmp_path / command)

    return run_command


def test_pipeline_produces_tokens_and_perplexity_scores(spark, tmp_path, run):
    texts = [
        generate_text(0, 200),
        generate_text(1, 200),
        generate_text(0, 200),
        "too short",
        generate_text(4, 200),
    ]
    documents = [(n, text, "web") for n, text in enumerate(texts)] + [
        (5, generate_text(5, 200), "spam")
    ]
    data_dir = write_corpus(
        tmp_path, documents=documents, benchmark=[(1, generate_text(4, 12))]
    )
    filtered_dir = run(
        "filter-quality", f"{data_dir}/documents.parquet", f"{data_dir}/labels.parquet"
    )
    decontaminated_dir = run(
        "decontaminate",
        run("deduplicate", filtered_dir),
        f"{data_dir}/benchmark.parquet",
    )
    mixed_dir = run("mix", "--budget", "3", decontaminated_dir, '{"web": 1}')
    tokens_df = read_token_shards(spark, run("tokenize", mixed_dir, tokenizer_file()))
    assert row_multiset(tokens_df, "doc_id") == {(0,): 2, (1,): 2}
    scores_df = spark.read.parquet(
        run("perplexity", decontaminated_dir, run("count-ngrams", mixed_dir))
    )
    assert max(scores_df.collect(), key=lambda row: row.perplexity).doc_id == 5


def test_scan_extract_and_format_chats_commands(spark, tmp_path, run):
    data_dir = write_corpus(
        tmp_path,
        documents=[(1, "Under the MIT license. token=abcdefghijklmnop")],
        pages=[(1, None, "<nav>Home</nav><article><p>The story.</p></article>")],
    )
    turns_df = spark.sql(
        "SELECT 1 AS conv_id, 0 AS turn, 'user' AS role, 'Hello' AS text"
    )
    turns_df.write.parquet(f"{data_dir}/turns")

    def get_first_row(*args: str):
        return spark.read.parquet(run(*args)).first()

    assert (
        get_first_row("scan-licenses", f"{data_dir}/documents.parquet").matches[0].label
        == "mit"
    )
    assert (
        get_first_row("scan-secrets", f"{data_dir}/documents.parquet").findings[0].kind
        == "assign"
    )
    assert get_first_row("extract", f"{data_dir}/pages.parquet").text == "The story."
    formatted = get_first_row("format-chats", f"{data_dir}/turns", tokenizer_file())
    assert formatted.text == "<|im_start|>user\nHello<|im_end|>\n"
