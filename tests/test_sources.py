import re
from collections import Counter

import pytest

from tastemill.jobs.baskets import publish_pruned_baskets, publish_rules
from tastemill.operators.similarity import sort_similarity
from tastemill.session import setting
from tastemill.sources import readers, writers
from tastemill.sources.lines import MalformedLinesError, read_lines
from tastemill.sources.synthetic import generate_baskets
from tests.support import create_df, read_output_lines, collect_tuples, write_lines

RULES_SCHEMA = "antecedent array<string>, consequent array<string>, confidence double"


def test_lines_are_numbered_in_order_across_splits_and_files(spark, tmp_path):
    lines = [f"línea {number}" for number in range(900)]
    write_lines(tmp_path / "b.txt", lines[200:])
    write_lines(tmp_path / "a.txt", lines[:200])
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        numbered = read_lines(spark, str(tmp_path))
    assert collect_tuples(numbered, "line_no", "line") == list(enumerate(lines, 1))


def test_read_baskets_deduplicates_items_without_trimming(spark, tmp_path):
    path = write_lines(tmp_path / "baskets", ["B,,A,", "A,A", "A, B", ""])
    assert collect_tuples(readers.read_baskets(spark, path)) == [
        (1, ["A", "B"]),
        (2, ["A"]),
        (3, [" B", "A"]),
        (4, []),
    ]


def test_read_ratings_handles_bom_and_crlf(spark, tmp_path):
    path = tmp_path / "ratings.csv"
    path.write_bytes(b"\xef\xbb\xbf1,10,4.5\r\nuser,movie,rating\r\n2 , 10 , 3,extra")
    ratings = readers.read_ratings(spark, str(path)).drop("rated_at")
    assert collect_tuples(ratings) == [(1, 1, 10, 4.5), (3, 2, 10, 3.0)]


@pytest.mark.parametrize(
    "reader", [readers.read_ratings, readers.read_named_ratings, readers.read_catalog]
)
def test_strict_readers_report_first_malformed_line(spark, tmp_path, reader):
    valid_path = write_lines(tmp_path / "good.csv", ["1,10,4"])
    malformed_path = write_lines(tmp_path / "bad.csv", ["1,10,4", "oops", ""])
    assert (
        reader(spark, valid_path, strict=True).count()
        == reader(spark, malformed_path).count()
        == 1
    )
    with pytest.raises(
        MalformedLinesError, match=r"2 malformed .* line 2 .*bad.csv \(short\)"
    ):
        reader(spark, malformed_path, strict=True)


def test_read_preferences_applies_updates_and_deletes_in_line_order(spark, tmp_path):
    lines = [
        "# note",
        "1,1,2",
        "1\t1\t3",
        "1,2,4",
        "1,2,",
        "1,3,",
        "1,3,5",
        "1,1",
        "1,1,liked",
    ]
    path = write_lines(tmp_path / "preferences", lines)
    assert collect_tuples(readers.read_preferences(spark, path)) == [
        (1, 1, 3.0),
        (1, 3, 5.0),
    ]


def test_write_rules_backs_up_and_replaces_existing_directory(spark, tmp_path):
    write_lines(tmp_path / "rules/part-00000", ["from another tool"])
    rules = create_df(
        spark, [(["A"], ["B", "C"], 0.4), (["A", "B"], ["C"], 1.0)], RULES_SCHEMA
    )
    writers.write_rules(rules, f"{tmp_path}/rules")
    assert sorted(read_output_lines(tmp_path / "rules")) == [
        "(<A,B>,<C>,1.0)",
        "(<A>,<C,B>,0.4)",
    ]
    (backup_dir,) = tmp_path.glob("_rules.*")
    assert read_output_lines(backup_dir) == ["from another tool"]


@pytest.mark.parametrize(("single_file", "n_files"), [(True, 1), (False, 3)])
def test_single_file_option_controls_part_file_merging(
    spark, tmp_path, single_file, n_files
):
    rules = create_df(
        spark, [([f"A{number}"], ["B"], 0.5) for number in range(60)], RULES_SCHEMA
    )
    writers.write_rules(rules.repartition(3), f"{tmp_path}/rules", single_file)
    assert len(list(tmp_path.glob("rules/part-*"))) == n_files
    assert (
        len(read_output_lines(tmp_path / "rules"))
        == len(set(read_output_lines(tmp_path / "rules")))
        == 60
    )


def test_output_cannot_overwrite_existing_file_or_input_directory(spark, tmp_path):
    baskets_path = write_lines(tmp_path / "in/baskets.csv", ["A,B"])
    with pytest.raises(FileExistsError):
        writers.write_rules(create_df(spark, [], RULES_SCHEMA), baskets_path)
    for publish in (publish_rules, publish_pruned_baskets):
        with pytest.raises(ValueError, match="holds the input"):
            publish(spark, baskets_path, f"file://{tmp_path}/in/")
    assert (tmp_path / "in/baskets.csv").exists()


def test_similarities_round_trip_in_order_and_cannot_be_overwritten(spark, tmp_path):
    rows = [(3, 4, -1.0), (1, 2, 0.0), (1, 3, 1e-06), (2, 3, 1.0), (1, 4, None)]
    ordered = sort_similarity(
        create_df(spark, rows[::-1], "id_a long, id_b long, similarity double")
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        output_dir = writers.write_similarity(ordered, str(tmp_path), "first")
    loaded = (
        readers.read_similarity(spark, output_dir).orderBy("position").drop("position")
    )
    assert list(map(tuple, loaded.collect())) == rows
    assert read_output_lines(output_dir)[0::4] == ["3,4,-1.0", "1,4,"]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        writers.write_similarity(ordered, str(tmp_path), "first")


def test_synthetic_baskets_match_expected_distribution(spark):
    baskets = [items for _, items in collect_tuples(generate_baskets(spark, 4_000))]
    sizes = Counter(map(len, baskets))
    assert set(sizes) == set(range(1, 11))
    assert sizes[1] / len(baskets) == pytest.approx(0.1, abs=0.02)
    assert sum(sizes[size] for size in range(2, 6)) / len(baskets) == pytest.approx(
        0.8, abs=0.02
    )

    products = {product for basket in baskets for product in basket}
    assert all(re.fullmatch(r"[QYLFXM]_00[0-5]\d", product) for product in products)
    assert all(
        30 <= n <= 59 for n in Counter(product[0] for product in products).values()
    )
    assert all(basket == sorted(set(basket)) for basket in baskets)
    same_category = [
        basket[0][0] == basket[1][0] for basket in baskets if len(basket) == 2
    ]
    assert sum(same_category) / len(same_category) == pytest.approx(
        0.75**2 + 5 * 0.05**2, abs=0.06
    )


def test_synthetic_baskets_depend_only_on_seed_and_round_trip_through_files(
    spark, tmp_path
):
    writers.write_baskets(generate_baskets(spark, 50, partitions=3), str(tmp_path))
    expected = collect_tuples(generate_baskets(spark, 50, partitions=1), "items")
    assert (
        collect_tuples(readers.read_baskets(spark, str(tmp_path)), "items") == expected
    )
    assert collect_tuples(generate_baskets(spark, 50, seed=1), "items") != expected
