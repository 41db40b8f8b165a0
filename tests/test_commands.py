"""End-to-end tests that run jobs through the CLI on real text files."""

import re
from ast import literal_eval

import pyarrow.parquet as pq
import pytest

from tastemill import cli
from tastemill.commands import COMMANDS
from tastemill.queries import baskets_sql, evaluation_sql, inputs, recommendations_sql
from tests.comparison import assert_same_table, run_sql
from tests.support import read_output_lines, write_lines


@pytest.fixture
def as_text(awkward_data, tmp_path):
    def export_table(table_name):
        lines = pq.read_table(inputs.path(awkward_data, table_name)).sort_by("line_no")[
            "line"
        ]
        return write_lines(tmp_path / f"{table_name}.csv", lines.to_pylist())

    return export_table


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_command(*args):
        result_path = tmp_path_factory.mktemp("command") / "result"
        cli.main([*map(str, args), "--save", str(result_path)], spark)
        return pq.read_table(result_path)

    return run_command


def assert_same_values(actual, statement, data_dir):
    expected = run_sql(statement, data_dir)
    assert expected.num_rows
    assert_same_table(actual.rename_columns(expected.column_names), expected)


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__.split()[0] in capsys.readouterr().out


def test_association_rules_rerun_writes_no_duplicates(
    run, as_text, awkward_data, tmp_path
):
    baskets_path = as_text("basket_lines")
    output_dir = tmp_path / "rules"
    strict_rules = run(
        "association-rules",
        baskets_path,
        output_dir,
        "--min-confidence",
        1,
        "--max-size",
        2,
    )
    assert set(strict_rules["confidence"].to_pylist()) == {1.0}
    run("association-rules", baskets_path, output_dir)
    expected = [
        f"(<{rule['antecedent']}>,<{','.join(rule['consequent'].split(',')[::-1])}>,"
        f"{rule['confidence']})"
        for rule in run_sql(baskets_sql.ASSOCIATION_RULES, awkward_data).to_pylist()
    ]
    assert sorted(read_output_lines(output_dir)) == sorted(expected)


def test_prune_baskets_is_idempotent(run, as_text, tmp_path):
    run("prune-baskets", as_text("basket_lines"), tmp_path / "once")
    second_result = run("prune-baskets", tmp_path / "once", tmp_path / "twice")
    assert set(second_result["n_removed"].to_pylist()) == {0}
    assert sorted(read_output_lines(tmp_path / "twice")) == sorted(
        read_output_lines(tmp_path / "once")
    )


def test_pooled_matrix_writes_new_directories_per_run(
    run, as_text, awkward_data, tmp_path
):
    command = (
        "pooled-matrix",
        as_text("rating_lines"),
        as_text("movie_lines"),
        tmp_path,
    )
    recs = run(*command)
    assert_same_values(recs, recommendations_sql.POOLED_LISTS, awkward_data)
    single_user_sql = f"FROM ({recommendations_sql.POOLED_LISTS}) WHERE user_id = 1"
    assert_same_values(run(*command, "--user", 1), single_user_sql, awkward_data)

    run_ids = sorted(run_dir.name for run_dir in (tmp_path / "user_movie").iterdir())
    assert len(run_ids) == 2 and all(
        re.fullmatch(r"\d{13}", run_id) for run_id in run_ids
    )
    pair_lines = read_output_lines(tmp_path / "movie_similarity" / run_ids[0])
    similarities = [float(line.split(",")[2] or "inf") for line in pair_lines]
    assert similarities == sorted(similarities)
    cells = set(
        map(literal_eval, read_output_lines(tmp_path / "user_movie" / run_ids[0]))
    )
    assert (1, 4, 3.0, 0) in cells
    assert {
        (row["user_id"], row["item_id"], row["score"], 1) for row in recs.to_pylist()
    } < cells


def test_personal_matrix_output_matches_returned_rows(run, as_text, tmp_path):
    input_paths = as_text("rating_lines"), as_text("movie_lines")
    matrix = run("personal-matrix", *input_paths, tmp_path / "out")
    (run_dir,) = (tmp_path / "out").iterdir()
    returned_rows = [tuple(row.values()) for row in matrix.to_pylist()]
    assert sorted(map(literal_eval, read_output_lines(run_dir))) == sorted(
        returned_rows
    )


def test_sql_scores_registers_views_unless_strict_validation_fails(
    spark, run, as_text, awkward_data, capsys, caplog
):
    command = ("sql-scores", as_text("rating_lines"), as_text("movie_lines"))
    spark.catalog.dropTempView("movie_ratings")
    with pytest.raises(SystemExit, match="1"):
        run(*command, "--strict")
    assert "malformed" in capsys.readouterr().err
    assert not spark.catalog.tableExists("movie_ratings")

    single_user_sql = (
        f"FROM ({recommendations_sql.FIVE_NEIGHBOR_SCORES}) WHERE user_id = 2"
    )
    assert_same_values(run(*command, "--user", 2), single_user_sql, awkward_data)
    assert "malformed" in caplog.text
    assert (
        sum(line.startswith("|") for line in capsys.readouterr().out.splitlines()) == 22
    )
    assert spark.sql(
        "SELECT * FROM movie_ratings JOIN movie_titles USING (item_id)"
    ).count()


@pytest.mark.parametrize(
    ("command", "statement"),
    [
        ("item-based", recommendations_sql.CITY_BLOCK_LISTS),
        ("user-based", recommendations_sql.USER_BASED_LISTS),
    ],
    ids=["item-based", "user-based"],
)
def test_recommendations_respect_limit_and_user_filter(
    run, as_text, awkward_data, command, statement
):
    user_ids = sorted(set(run_sql(statement, awkward_data)["user_id"].to_pylist()))[-2:]
    recs = run(
        command, as_text("preference_lines"), "--n", 2, "--users", *user_ids, 404
    )
    filtered_sql = (
        f"FROM ({statement}) WHERE rank <= 2 AND user_id IN {tuple(user_ids)}"
    )
    assert_same_values(recs, filtered_sql, awkward_data)


def test_named_factors_filters_by_name_and_rejects_malformed_lines_in_strict_mode(
    run, as_text
):
    command = (
        "named-factors",
        as_text("named_rating_lines"),
        "--rank",
        2,
        "--iterations",
        2,
    )
    recs = run(*command, "--names", "Ann", "nobody")
    assert recs["user_name"].to_pylist() == ["Ann"] * 3
    assert {"Ann", "ann"} < set(
        run(*command, "--result", "user-vectors")["user_name"].to_pylist()
    )
    with pytest.raises(SystemExit, match="1"):
        run(*command, "--strict")


def test_saved_model_recommends_by_name_without_retraining(
    run, as_text, tmp_path, monkeypatch
):
    model_dir = tmp_path / "model"
    options = ("--rank", 2, "--iterations", 2, "--names", "Ann")
    expected = run(
        "named-factors", as_text("named_rating_lines"), *options, "--model", model_dir
    )
    mtimes = {file: file.stat().st_mtime_ns for file in model_dir.rglob("*")}
    monkeypatch.delattr("tastemill.operators.als.ALS")

    actual = run("ask-model", model_dir, "--names", "Ann", "nobody")
    assert actual.sort_by("rank").to_pylist() == expected.sort_by("rank").to_pylist()
    top_users = run(
        "ask-model", model_dir, "--movies", expected["item_id"][0], "--n", 10_000
    )
    assert {"Ann", "ann"} < set(top_users["user_name"].to_pylist())
    assert {file: file.stat().st_mtime_ns for file in model_dir.rglob("*")} == mtimes


def test_item_based_requests_recommends_for_single_user(run, awkward_data):
    recs = run(
        "item-based-requests",
        inputs.path(awkward_data, "ratings"),
        "--user",
        1,
        "--n",
        2,
    )
    assert sorted(recs["rank"].to_pylist()) == [1, 2]


def test_evaluate_respects_split_fractions_and_seed(run, awkward_data):
    options = ("--train-share", 0.5, "--user-share", 0.9, "--seed", 7)
    metrics = run(
        "evaluate", "item_based", inputs.path(awkward_data, "preferences"), *options
    )
    statement = evaluation_sql.CITY_BLOCK_ERROR
    for default, override in (("< 0.7", "< 0.5"), ("< 0.3", "< 0.9"), ("'42:", "'7:")):
        statement = statement.replace(default, override)
    assert_same_values(metrics, statement, awkward_data)


def test_query_command_looks_up_queries_by_name(run, small_data, capsys):
    assert run("query", "product_frequencies", small_data).num_rows
    with pytest.raises(SystemExit, match="1"):
        run("query", "no_such_query", small_data)
    assert "choose from" in capsys.readouterr().err


def test_fold_in_adds_new_users_to_trained_model(run, as_text, awkward_data, tmp_path):
    preferences_path = inputs.path(awkward_data, "preferences")
    assert (
        run(
            "train-factors", preferences_path, tmp_path, "--rank", 2, "--iterations", 1
        ).num_rows
        == 1
    )
    new_users = run("fold-in", tmp_path / "model", as_text("preference_lines"))
    assert {len(features) for features in new_users["features"].to_pylist()} == {2}


@pytest.mark.parametrize(
    ("command", "n_rows"),
    [
        (["merge-ratings"], 3),
        (["apply-preferences", "preferences"], 3),
        (["apply-preferences", "dictionary"], 2),
        (["apply-preferences", "similarity"], 1),
    ],
)
def test_store_can_be_initialized_from_file(run, tmp_path, command, n_rows):
    input_path = write_lines(tmp_path / "lines.csv", ["1,1,2", "1,2,4", "2,1,5"])
    assert run(*command, tmp_path / "store", input_path).num_rows == n_rows


def test_stream_rules_consumes_generated_baskets(run, tmp_path):
    run("generate-baskets", tmp_path / "baskets", "--n", 400, "--files", 2)
    assert len(read_output_lines(tmp_path / "baskets")) == 400
    assert run("stream-rules", tmp_path / "baskets", tmp_path / "job").num_rows
