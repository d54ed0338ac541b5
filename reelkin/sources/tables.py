"""Input table schemas, with batch and streaming readers."""

from pyspark.sql import DataFrame, SparkSession

from reelkin import filesystem, settings

SCHEMAS = {
    "ratings": "user_id long, item_id long, rating double, ts long",
    "rating_text_lines": "line_id long, file_name string, line string",
    "rating_csv_lines": "line_id long, file_name string, line string",
    "movies": "item_id long, title string, genres string",
    "movie_csv_lines": "line_id long, line string",
    "guest_ratings": "guest_id long, item_id long, rating double",
    "guest_sheets": "sheet_id long, stars array<double>",
    "lookup_pairs": "user_id long, item_id long",
    "preset_centers": "cluster_id long, item_id long, weight double",
    "preset_bands": "band_id long, center double",
}

# Options for a lossless write/read round trip. For CSV that means standard quoting, distinguishing
# null from the empty string, and preserving whitespace and line breaks.
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": True,
        "escape": '"',
        "nullValue": r"\N",
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


def infer_format(path: str) -> str:
    """Infer the file format from a path's extension, defaulting to Parquet."""
    extension = path.rstrip("/").rpartition(".")[2]
    return extension if extension in FORMAT_OPTIONS else "parquet"


def read_table(
    spark: SparkSession, path: str, schema: str, file_format: str | None = None
) -> DataFrame:
    """Read a file or directory with an explicit schema."""
    file_format = file_format or infer_format(path)
    return spark.read.load(path, file_format, schema, **FORMAT_OPTIONS[file_format])


def stream_table(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the files arriving in a directory, or a single file, as a stream."""
    file_format = infer_format(path)
    files_per_batch = files_per_batch or settings.BATCH_FILES.get(spark)
    options = {**FORMAT_OPTIONS[file_format], "maxFilesPerTrigger": files_per_batch}
    if filesystem.is_file(spark, path):
        # The file source only accepts directories and globs, so match the file with a glob.
        parent_dir, slash, file_name = filesystem.escape_glob(path).rpartition("/")
        path = f"{parent_dir}{slash}{{{file_name}}}"
    return spark.readStream.load(path, file_format, schema, **options)
