"""End-to-end CLI tests, from input files to written results. All ratings are synthetic."""

import pytest

from reelkin.cli import get_jobs, main
from tests.comparing import assert_same_rows

RATINGS = [(1, 0, 5), (1, 1, 4), (1, 2, 1), (1, 3, 2), (2, 0, 1), (2, 1, 3), (2, 3, 5)]


def write_ratings(path, separator):
    path.write_text("\n".join(separator.join(map(str, [*row, 0])) for row in RATINGS))


def test_list_command_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_jobs())
    assert all(line.endswith(".") for line in lines)


def test_rejects_unknown_job():
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "--data", "in", "--output", "out"])


def test_runs_job_with_options(spark, small_dir, tmp_path):
    path_args = ["--data", small_dir, "--output", str(tmp_path)]
    main(
        [
            "run",
            "preview_ratings_csv",
            *path_args,
            "--set",
            "n_rows=3",
            "--format",
            "json",
        ]
    )
    assert spark.read.json(f"{tmp_path}/preview_ratings_csv").count() == 3


def test_user_based_from_csv_files(spark, tmp_path, capsys):
    write_ratings(tmp_path / "ratings.csv", ",")
    (tmp_path / "catalog.csv").write_text('movieId,title,genres\n3,"Kiln, The",Drama\n')
    (tmp_path / "answers.csv").write_text(
        "guest_id,item_id,rating\n9,0,5\n9,1,3\n9,2,1\n"
    )
    input_args = [
        f"--{name}={tmp_path}/{name}.csv" for name in ("ratings", "catalog", "answers")
    ]

    main(["user-based", *input_args, f"--output={tmp_path}/out", "--k=1", "--strict"])

    assert "Kiln, The" in capsys.readouterr().out
    recommendations_df = spark.read.parquet(f"{tmp_path}/out/recommendations")
    assert_same_rows(
        recommendations_df.select("guest_id", "user_id", "title"), [(9, 1, "Kiln, The")]
    )


def test_item_based_from_text_files(spark, tmp_path):
    write_ratings(tmp_path / "ratings.txt", "::")
    (tmp_path / "sheets.json").write_text('{"sheet_id": 9, "stars": [5, 3, 1]}\n')
    input_args = [
        f"--ratings={tmp_path}/ratings.txt",
        f"--sheets={tmp_path}/sheets.json",
    ]

    main(["item-based", *input_args, f"--output={tmp_path}/out", "--k=1"])

    recommendations_df = spark.read.parquet(f"{tmp_path}/out/recommendations")
    assert_same_rows(
        recommendations_df.select("sheet_id", "item_id"),
        [(9, item) for item in range(4)],
    )
